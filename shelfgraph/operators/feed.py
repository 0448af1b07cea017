"""Operators on the catalog feed: versions, merges, change logs and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph import schemas

RECORD_COLUMNS = [f.name for f in schemas.CATALOG.fields]
VALUE_COLUMNS = RECORD_COLUMNS[1:]
FEED_COLUMNS = [f.name for f in schemas.CATALOG_FEED.fields]


def distinct_deliveries(feed: DataFrame) -> DataFrame:
    """One row per (id, batch_no): rows equal in those two columns are re-sent copies."""
    return feed.dropDuplicates(["id", "batch_no"])


_REST = FEED_COLUMNS[1:]


def first_versions(feed: DataFrame) -> DataFrame:
    """Per id, the feed row with the smallest (delivered_at, batch_no).

    The id stays the grouping column (not a field unpacked from the chosen row),
    so the result keeps its hash partitioning by id for later per-id work.
    """
    row = F.min_by(F.struct(*_REST), F.struct("delivered_at", "batch_no"))
    return feed.groupBy("id").agg(row.alias("r")).select("id", *[F.col(f"r.{c}").alias(c) for c in _REST])


def earliest_rows(feed: DataFrame, order: str) -> DataFrame:
    """Per id, the feed row with the smallest ``order``, which is kept; partitioned as in :func:`first_versions`."""
    row = F.min_by(F.struct(*_REST), order)
    return feed.groupBy("id").agg(row.alias("r"), F.min(order).alias(order)).select("id", *[F.col(f"r.{c}").alias(c) for c in _REST], order)


def latest_versions(feed: DataFrame) -> DataFrame:
    """Per id, the feed row with the largest (delivered_at, batch_no)."""
    row = F.max_by(F.struct(*_REST), F.struct("delivered_at", "batch_no"))
    return feed.groupBy("id").agg(row.alias("r")).select("id", *[F.col(f"r.{c}").alias(c) for c in _REST])


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into a current table: per id, keep the later version.

    Merging is associative and idempotent, so batch-by-batch merging in delivery
    order equals merging everything at once, and repeating a batch changes nothing.
    """
    return latest_versions(current.select(*FEED_COLUMNS).unionByName(batch.select(*FEED_COLUMNS)))


def feed_change_log(feed: DataFrame) -> DataFrame:
    """(id, batch_no, previous_batch_no, changed) for every version after an id's first."""
    rows = distinct_deliveries(feed)
    w = Window.partitionBy("id").orderBy("delivered_at", "batch_no")
    prev = rows.select("id", "batch_no", *VALUE_COLUMNS,
                       F.lag("batch_no").over(w).alias("previous_batch_no"),
                       *[F.lag(c).over(w).alias(f"_prev_{c}") for c in VALUE_COLUMNS],
                       F.row_number().over(w).alias("_n"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in sorted(VALUE_COLUMNS)]))
    return prev.where(F.col("_n") > 1).select("id", "batch_no", "previous_batch_no", changed.alias("changed"))


def validate_feed(feed: DataFrame) -> DataFrame:
    """(id, batch_no, status): 'empty_id', 'no_words' (nothing searchable) or 'ok'.

    A value yields a word exactly when it holds a letter or a digit, so the check is
    one regular expression over the record's joined values.
    """
    rows = distinct_deliveries(feed)
    editions = F.coalesce(F.col("editions"), F.array().cast(schemas.CATALOG["editions"].dataType))
    ed_values = F.flatten(F.transform(F.filter(editions, lambda e: e.isNotNull()), lambda e: F.concat(
        F.coalesce(e["names"], F.array().cast("array<string>")),
        F.coalesce(e["isbn13"], F.array().cast("array<string>")),
        F.coalesce(e["publication_dates"], F.array().cast("array<string>")))))
    text = F.concat_ws(" ", *[F.concat_ws(" ", F.coalesce(F.col(c), F.array().cast("array<string>")))
                              for c in ("names", "descriptions", "first_published", "authors", "genres")],
                       F.concat_ws(" ", ed_values))
    status = (F.when(F.col("id").isNull() | F.col("id").rlike(r"^\s*$"), F.lit("empty_id"))
              .when(~text.rlike(r"[\p{L}\p{N}]"), F.lit("no_words")).otherwise(F.lit("ok")))
    return rows.select("id", "batch_no", status.alias("status"))


# Reference SQL (DuckDB) over the ``catalog_feed`` table.
UPSERT_CATALOG_FEED_SQL = """
SELECT id, batch_no, delivered_at, names, descriptions, first_published, authors, genres, editions
FROM catalog_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC, batch_no DESC) = 1
"""

FEED_CHANGE_LOG_SQL = """
WITH d AS (SELECT * FROM catalog_feed QUALIFY row_number() OVER (PARTITION BY id, batch_no) = 1),
w AS (
    SELECT id, batch_no,
           lag(batch_no) OVER win AS previous_batch_no,
           row_number() OVER win AS rn,
           [CASE WHEN authors IS DISTINCT FROM lag(authors) OVER win THEN 'authors' END,
            CASE WHEN descriptions IS DISTINCT FROM lag(descriptions) OVER win THEN 'descriptions' END,
            CASE WHEN editions IS DISTINCT FROM lag(editions) OVER win THEN 'editions' END,
            CASE WHEN first_published IS DISTINCT FROM lag(first_published) OVER win THEN 'first_published' END,
            CASE WHEN genres IS DISTINCT FROM lag(genres) OVER win THEN 'genres' END,
            CASE WHEN names IS DISTINCT FROM lag(names) OVER win THEN 'names' END] AS flags
    FROM d WINDOW win AS (PARTITION BY id ORDER BY delivered_at, batch_no)
)
SELECT id, batch_no, previous_batch_no, list_filter(flags, lambda x: x IS NOT NULL) AS changed
FROM w WHERE rn > 1
"""

VALIDATE_CATALOG_FEED_SQL = r"""
WITH d AS (SELECT * FROM catalog_feed QUALIFY row_number() OVER (PARTITION BY id, batch_no) = 1),
texts AS (
    SELECT id, batch_no,
           concat_ws(' ',
               array_to_string(list_filter(coalesce(names, []), lambda x: x IS NOT NULL), ' '),
               array_to_string(list_filter(coalesce(descriptions, []), lambda x: x IS NOT NULL), ' '),
               array_to_string(list_filter(coalesce(first_published, []), lambda x: x IS NOT NULL), ' '),
               array_to_string(list_filter(coalesce(authors, []), lambda x: x IS NOT NULL), ' '),
               array_to_string(list_filter(coalesce(genres, []), lambda x: x IS NOT NULL), ' '),
               array_to_string(list_filter(flatten(list_transform(list_filter(coalesce(editions, []),
                   lambda e: e IS NOT NULL),
                   lambda e: coalesce(e.names, []) || coalesce(e.isbn13, []) || coalesce(e.publication_dates, []))),
                   lambda x: x IS NOT NULL), ' ')) AS txt
    FROM d
)
SELECT id, batch_no,
       CASE WHEN id IS NULL OR regexp_matches(id, '^\s*$') THEN 'empty_id'
            WHEN NOT regexp_matches(coalesce(txt, ''), '[\p{L}\p{N}]') THEN 'no_words'
            ELSE 'ok' END AS status
FROM texts
"""
