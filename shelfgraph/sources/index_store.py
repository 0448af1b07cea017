"""The search index as ordinary Parquet tables.

Layout under the index folder::

    fields/part=P/field=F/ib=K/       id, value_idx, value          (id ranges, sorted)
    postings/part=P/field=F/tb=K/     term, id, tf, positions, dl   (term ranges, sorted)
    doc_lengths/part=P/field=F/       id, dl
    indexed/part=P/                   id, batch_no, delivered_at, fingerprint  (the version indexed)
    removed/part=P/                   old_part, id                  (records of earlier parts that P takes out)
    term_stats/part=P/field=F/tb=K/   term, df                      (what part P adds to or takes from the sums)
    field_stats/part=P/               field, n_docs, sum_dl         (likewise)
    _parts/P.bN                       commit marker of part P, which has N buckets (P.bN.whole: a build that
                                      replaces all parts before it)

A part is one build, one appended batch or one refresh.  It is written with ``overwrite``
into its own folder, so writing it again replaces it, and it counts only once its
commit marker exists: a crash leaves at most an uncommitted part, which readers
ignore.  No part changes an earlier one.  Readers leave out the records that later parts
removed and add up the statistics, so a small batch costs little however large the index is;
``compact_index`` in ``plans.jobs`` makes one part of many.

``tb`` is a hash bucket of the term and ``ib`` one of the book id.  Each part has as many
buckets as suit its size, always a power of two, so a word's bucket in any part follows from
its bucket in the largest.  A search reads
only the folders of its words' buckets, and the stored fields of a page of hits
only those of the hits' id buckets.  Tables are range-partitioned by (field,
bucket, term or id) before writing, so each file holds a narrow sorted range and
no task writes more than its share of a large bucket; Parquet row-group
statistics then skip most of a folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from shelfgraph import storage, vocab
from shelfgraph.functions.text import term_bucket
from shelfgraph.operators.index import add_field_stats, add_term_stats

PART = StructField("part", StringType())
FIELD = StructField("field", StringType())
TB = StructField("tb", IntegerType())

TABLES = {
    "fields": StructType([StructField("id", StringType()), StructField("value_idx", IntegerType()),
                          StructField("value", StringType()), PART, FIELD, StructField("ib", IntegerType())]),
    "postings": StructType([StructField("term", StringType()), StructField("id", StringType()),
                            StructField("tf", IntegerType()), StructField("positions", ArrayType(LongType())),
                            StructField("dl", LongType()), PART, FIELD, TB]),
    "doc_lengths": StructType([StructField("id", StringType()), StructField("dl", LongType()), PART, FIELD]),
    "indexed": StructType([StructField("id", StringType()), StructField("batch_no", LongType()),
                           StructField("delivered_at", TimestampType()), StructField("fingerprint", StringType()), PART]),
    "removed": StructType([StructField("old_part", StringType()), StructField("id", StringType()), PART]),
    "term_stats": StructType([StructField("term", StringType()), StructField("df", LongType()), PART, FIELD, TB]),
    "field_stats": StructType([StructField("field", StringType()), StructField("n_docs", LongType()),
                               StructField("sum_dl", LongType()), PART]),
}
#: Tables that every part has.
PART_TABLES = ("fields", "postings", "doc_lengths", "indexed", "term_stats", "field_stats")

MAX_BUCKETS = vocab.TERM_BUCKETS * 16
RECORDS_PER_BUCKET = 100_000
RECORDS_PER_TASK = 2_000


def choose_term_buckets(records: int) -> int:
    """A power of two near records / 100,000, between 1 and ``MAX_BUCKETS``."""
    buckets = 1
    while buckets * RECORDS_PER_BUCKET < records and buckets < MAX_BUCKETS:
        buckets *= 2
    return buckets


def part_name(n: int) -> str:
    return f"{n:06d}"


@dataclass(frozen=True)
class Index:
    """Handle on an index folder; every accessor returns a lazily read DataFrame."""

    spark: SparkSession
    path: str

    def _markers(self) -> list[str]:
        return storage.current_markers(self.spark, f"{self.path}/_parts")

    def part_buckets(self) -> dict[str, int]:
        """The committed parts, in order, and how many buckets each has."""
        names = [m.removesuffix(storage.WHOLE).split(".b") for m in self._markers()]
        return {name: int(buckets) for name, buckets in names}

    def committed_parts(self) -> list[str]:
        return list(self.part_buckets())

    def next_part(self) -> int:
        parts = self.committed_parts()
        return int(parts[-1]) + 1 if parts else 0

    def free_part(self) -> int:
        """A number above those of all parts, complete or not."""
        begun = [int(d.removeprefix("part=")) for t in PART_TABLES for d in storage.list_dirs(self.spark, f"{self.path}/{t}")
                 if d.startswith("part=")]
        return max([self.next_part(), *[n + 1 for n in begun]])

    def commit_notes(self) -> list[str]:
        """The notes that the committed parts were committed with."""
        return [storage.read_text(self.spark, f"{self.path}/_parts/{m}") or "" for m in self._markers()]

    def is_complete(self) -> bool:
        """True when at least one part is committed and all tables of all parts are present."""
        parts = self.committed_parts()
        return bool(parts) and all(storage.is_complete(self.spark, f"{self.path}/{t}/part={p}")
                                   for p in parts for t in PART_TABLES)

    def with_buckets(self, terms: DataFrame) -> DataFrame:
        """``terms`` with a row for each bucket (``tb``) that the term of a row has in any part."""
        sizes = sorted(set(self.part_buckets().values())) or [1]
        return terms.withColumn("tb", F.explode(F.array_distinct(F.array(*[term_bucket(F.col("term"), n) for n in sizes]))))

    def read_parts(self, table: str, parts: list[str]) -> DataFrame:
        """Read the given parts of a table; uncommitted parts are pruned by the ``part`` filter."""
        schema = TABLES[table]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).parquet(f"{self.path}/{table}")
                .where(F.col("part").isin(parts)))

    def removed(self) -> DataFrame | None:
        """(part, id) of the records that a later part took out; None when there are none."""
        parts = self.committed_parts()
        with_removals = {d.removeprefix("part=") for d in storage.list_dirs(self.spark, f"{self.path}/removed")}
        parts = [p for p in parts if p in with_removals]
        return self.read_parts("removed", parts).select(F.col("old_part").alias("part"), "id") if parts else None

    def _current(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with part and id) without those of removed records."""
        removed = self.removed()
        return rows if removed is None else rows.join(removed, ["part", "id"], "left_anti")

    def _table(self, table: str) -> DataFrame:
        return self._current(self.read_parts(table, self.committed_parts()))

    def fields(self) -> DataFrame:
        return self._table("fields").select("id", "field", "value_idx", "value")

    def postings_with_lengths(self, with_bucket: bool = False) -> DataFrame:
        cols = ["field", "term", "id", "tf", "positions", "dl"] + (["tb"] if with_bucket else [])
        return self._table("postings").select(*cols)

    def _folders(self, table: str, field: str, bucket_column: str, buckets: list[int]) -> DataFrame | None:
        """Read just the bucket folders of one field (None when none of them exists).

        ``buckets`` are those of an index of ``MAX_BUCKETS``; smaller parts have them modulo their size.
        """
        if field not in vocab.INDEX_FIELDS:
            return None
        paths = [f"{self.path}/{table}/part={p}/field={field}/{bucket_column}={b}"
                 for p, n in self.part_buckets().items() for b in sorted({b % n for b in buckets})]
        paths = [p for p in paths if storage.exists(self.spark, p)]
        if not paths:
            return None
        return (self.spark.read.schema(TABLES[table]).option("basePath", f"{self.path}/{table}")
                .parquet(*paths))

    def stored_fields_of(self, fields: list[str], buckets: list[int]) -> DataFrame:
        """Field values of the given fields, read only from the folders of the given id buckets."""
        frames = [df for df in (self._folders("fields", f, "ib", buckets) for f in fields) if df is not None]
        out = self.spark.createDataFrame([], TABLES["fields"])
        for i, frame in enumerate(frames):
            out = out.unionByName(frame) if i else frame
        return self._current(out).select("id", "field", "value_idx", "value")

    def postings_of(self, field: str, terms: list[str], buckets: list[int]) -> DataFrame:
        """Postings (with ``dl``) of some words of one field, listing only their bucket folders."""
        df = self._folders("postings", field, "tb", buckets)
        if df is None:
            df = self.spark.createDataFrame([], TABLES["postings"])
        return self._current(df.where(F.col("term").isin(list(terms)))).select("field", "term", "id", "tf", "positions", "dl")

    def term_stats_of(self, field: str, terms: list[str], buckets: list[int]) -> DataFrame:
        df = self._folders("term_stats", field, "tb", buckets)
        if df is None:
            df = self.spark.createDataFrame([], TABLES["term_stats"])
        return add_term_stats(df.where(F.col("term").isin(list(terms))))

    def postings(self) -> DataFrame:
        return self.postings_with_lengths().drop("dl")

    def doc_lengths(self) -> DataFrame:
        return self._table("doc_lengths").select("field", "id", "dl")

    def indexed(self) -> DataFrame:
        return self._table("indexed").select("id", "batch_no", "delivered_at")

    def fingerprints(self) -> DataFrame:
        """(part, id, fingerprint) of each indexed record."""
        return self._table("indexed").select("part", "id", "fingerprint")

    def term_stats(self, only: DataFrame | None = None) -> DataFrame:
        """(field, term, df); with ``only``, from :meth:`with_buckets`, just for those terms."""
        parts = self.committed_parts()
        counts = self.read_parts("term_stats", parts)
        if only is not None:
            counts = counts.join(only, ["field", "tb", "term"], "left_semi")
        return add_term_stats(counts) if len(parts) > 1 else counts.select("field", "term", "df")

    def field_stats(self) -> DataFrame:
        """(field, n_docs, sum_dl, avgdl)."""
        return add_field_stats(self.read_parts("field_stats", self.committed_parts()))

    def _tasks(self, records: int) -> int:
        spark = self.spark
        most = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
        return max(1, min(most, -(-records // RECORDS_PER_TASK)))

    def write_part(self, n: int, fields: DataFrame, postings: DataFrame, lengths: DataFrame,
                   indexed: DataFrame, records: int) -> int:
        """Write the tables of one part (replacing a previous attempt at it); returns its number of buckets.

        ``records``, the number of records indexed, sizes the part: about one task per
        ``RECORDS_PER_TASK`` records, at most the shuffle partitions.
        """
        p = part_name(n)
        buckets = choose_term_buckets(records)
        tasks = self._tasks(records)

        def write(table: str, rows: DataFrame, key: str, bucket: str) -> None:
            rows = rows.withColumn(bucket, term_bucket(F.col(key), buckets))
            if tasks == 1:
                spread = rows.coalesce(1)
            else:
                # Range partitioning samples its input first; keep the rows so they are built once.
                rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
                spread = rows.repartitionByRange(tasks, "field", bucket, key)
            (spread.select(*[c for c in TABLES[table].names if c != "part"]).sortWithinPartitions("field", bucket, key)
             .write.mode("overwrite").partitionBy("field", bucket).parquet(f"{self.path}/{table}/part={p}"))
            if tasks > 1:
                rows.unpersist()

        write("fields", fields, "id", "ib")
        write("postings", postings, "term", "tb")
        (lengths.coalesce(tasks).select("id", "dl", "field").write.mode("overwrite").partitionBy("field")
         .parquet(f"{self.path}/doc_lengths/part={p}"))
        indexed.coalesce(tasks).select("id", "batch_no", "delivered_at", "fingerprint").write.mode("overwrite").parquet(
            f"{self.path}/indexed/part={p}")
        return buckets

    def write_parts(self, parts: list[str], part_of: DataFrame, fields: DataFrame, postings: DataFrame, lengths: DataFrame,
                    indexed: DataFrame, sizes: list[int]) -> int:
        """Write all tables of several new parts, statistics too, in one pass; returns the number of buckets of each.

        ``part_of`` has the part of each record (id, part) and ``sizes`` the parts' numbers of records.
        """
        buckets = choose_term_buckets(max(sizes, default=0))
        tasks = self._tasks(sum(sizes))

        def write(table: str, rows: DataFrame, order: str, *folders: str) -> None:
            folders = ("part", *folders)
            rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
            (rows.repartitionByRange(tasks, *folders, order).select(*TABLES[table].names).sortWithinPartitions(*folders, order)
             .write.mode("append").partitionBy(*folders).parquet(f"{self.path}/{table}"))
            rows.unpersist()

        write("fields", fields.join(part_of, "id").withColumn("ib", term_bucket(F.col("id"), buckets)), "id", "field", "ib")
        write("postings", postings.join(part_of, "id").withColumn("tb", term_bucket(F.col("term"), buckets)), "term", "field", "tb")
        write("doc_lengths", lengths.join(part_of, "id"), "id", "field")
        write("indexed", indexed, "id")
        terms = self.read_parts("postings", parts).groupBy("part", "field", "tb", "term").agg(F.count(F.lit(1)).alias("df"))
        write("term_stats", terms, "term", "field", "tb")
        stats = self.read_parts("doc_lengths", parts).groupBy("part", "field").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("dl").alias("sum_dl"))
        write("field_stats", stats, "field")
        for table in PART_TABLES:
            for p in parts:
                storage.write_text(self.spark, f"{self.path}/{table}/part={p}/_SUCCESS", "")
        return buckets

    def write_removed(self, n: int, records: DataFrame) -> None:
        """Write the records (part, id) that part ``n`` takes out of earlier parts."""
        records.select(F.col("part").alias("old_part"), "id").write.mode("overwrite").parquet(
            f"{self.path}/removed/part={part_name(n)}")

    def write_stats(self, n: int, terms: DataFrame, fields: DataFrame, buckets: int) -> None:
        """Write what part ``n`` adds to the statistics: (field, term, df) and (field, n_docs, sum_dl)."""
        p = part_name(n)
        bucketed = terms.withColumn("tb", term_bucket(F.col("term"), buckets))
        (bucketed.repartition("field", "tb").select("term", "df", "field", "tb").sortWithinPartitions("term")
         .write.mode("overwrite").partitionBy("field", "tb").parquet(f"{self.path}/term_stats/part={p}"))
        (fields.select("field", "n_docs", "sum_dl").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/field_stats/part={p}"))

    def commit(self, n: int, note: str = "", whole: bool = False, buckets: int = 1) -> None:
        """Make part ``n`` visible; with ``whole`` it takes the place of all parts before it."""
        storage.write_text(self.spark, f"{self.path}/_parts/{part_name(n)}.b{buckets}{storage.WHOLE if whole else ''}", note)
