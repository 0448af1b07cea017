"""Allow and block rules for URLs, matched by a sweep over sorted keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph.llm.staging import stage
from shelfgraph.llm.text import ascii_lower


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _reversed(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """The longest rule that fits each URL, and its verdict; one row per row of ``pages``.

    ``rules`` has (host, path, verdict).  A rule fits its host and all subdomains where the
    path starts with the rule's; of rules of equal length the longer host wins.  URLs that
    no rule fits get ``default`` and a null rule; a null URL, or one without ``://``, has an
    empty host and path.  Repeated rules count once (the smallest verdict).

    A rule is an interval of sorted paths below a reversed host, and intervals nest.  Rules and
    URLs are sorted together below each host, and a URL reads the stack of rules open at
    the last rule before it.  URLs are dealt over salts and every salt gets the rules,
    so a host with most of the pages is swept by many tasks.
    """
    salts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rules = (rules.groupBy(ascii_lower(F.col("host")).alias("host"), "path").agg(F.min("verdict").alias("verdict"))
             .withColumn("key", F.array_join(_reversed(F.col("host")), ".")))
    # A rule's stack: the rules of its host whose path starts its own, itself included.
    starts = rules.select("key", "path", F.explode(F.transform(
        F.sequence(F.lit(0), F.length("path")), lambda n: F.substring("path", F.lit(1), n))).alias("start"))
    stacks = (starts.join(rules.select("key", F.col("path").alias("start"), "host", "verdict"), ["key", "start"])
              .groupBy("key", "path").agg(F.collect_list(F.struct(
                  (F.length("host") + F.length("start")).alias("length"), F.length("host").alias("host_length"),
                  F.col("start").alias("path"), F.concat("host", "start").alias("rule"), "verdict")).alias("open")))
    stacks = stacks.select("key", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"), "path",
                           F.lit(0).alias("kind"), "open", F.lit(None).cast("string").alias("url"))

    urls = stage(pages.select(F.col(id_col), F.col(url_col).alias("url"),
                              url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")), "urls")
    once = urls.where("host <> ''").select("url", "host", "path").distinct()
    above = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda n: F.array_join(F.slice("labels", 1, n), "."))
    keys = (once.withColumn("labels", _reversed(F.col("host"))).select(F.explode(above).alias("key"), "path", "url")
            .join(rules.select("key").distinct(), "key", "left_semi")
            .select("key", F.pmod(F.xxhash64("url"), F.lit(salts)).cast("int").alias("salt"), "path",
                    F.lit(1).alias("kind"), F.lit(None).cast(stacks.schema["open"].dataType).alias("open"), "url"))
    sweep = Window.partitionBy("key", "salt").orderBy("path", "kind").rowsBetween(Window.unboundedPreceding, 0)
    swept = stacks.unionByName(keys).withColumn("open", F.last("open", ignorenulls=True).over(sweep)).where("kind = 1")
    fitting = F.filter("open", lambda r: F.startswith("path", r["path"]))
    best = (swept.select("url", F.array_max(fitting).alias("best")).where("best is not null")
            .groupBy("url").agg(F.max("best").alias("best")))
    return urls.join(best, "url", "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
