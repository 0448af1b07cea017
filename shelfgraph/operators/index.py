"""Building the search tables: field values, postings and ranking statistics.

Records are first hash-partitioned by id.  Every later aggregation groups by keys
that contain the id ((field, term, id) for postings, (field, id) for lengths), so
Spark reuses that partitioning and the exploded words are never shuffled; only
the per-term document frequencies need one more (partially aggregated) shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph import vocab
from shelfgraph.functions.text import words
from shelfgraph.operators.topk import top_k_per_group

STRINGS = "array<string>"


def _clean(values: Column) -> Column:
    """An array without NULL elements; NULL arrays become []."""
    return F.filter(F.coalesce(values, F.array().cast(STRINGS)), lambda v: v.isNotNull())


def _edition_values(editions: Column, part: str) -> Column:
    present = F.filter(F.coalesce(editions, F.array().cast("array<struct<id:string,names:array<string>,"
                                                            "isbn13:array<string>,publication_dates:array<string>>>")),
                       lambda e: e.isNotNull())
    return F.flatten(F.transform(present, lambda e: _clean(e[part])))


def flatten_fields(records: DataFrame) -> DataFrame:
    """One row per (id, field, value_idx, value) of the searchable text of each record.

    Edition names are searchable under ``type.object.name``; edition ISBNs and dates
    under their own fields; all edition values also under ``book.book.editions``.
    NULL arrays and NULL values add nothing; empty strings are kept.
    """
    ed_names = _edition_values(F.col("editions"), "names")
    ed_isbn = _edition_values(F.col("editions"), "isbn13")
    ed_dates = _edition_values(F.col("editions"), "publication_dates")
    per_field = F.array(
        F.struct(F.lit(vocab.ID_FIELD).alias("field"), F.array(F.col("id")).alias("values")),
        F.struct(F.lit(vocab.NAME).alias("field"), F.concat(_clean(F.col("names")), ed_names).alias("values")),
        F.struct(F.lit(vocab.DESCRIPTION).alias("field"), _clean(F.col("descriptions")).alias("values")),
        F.struct(F.lit(vocab.FIRST_PUBLISHED).alias("field"), _clean(F.col("first_published")).alias("values")),
        F.struct(F.lit(vocab.AUTHOR).alias("field"), _clean(F.col("authors")).alias("values")),
        F.struct(F.lit(vocab.GENRE).alias("field"), _clean(F.col("genres")).alias("values")),
        F.struct(F.lit(vocab.ISBN13).alias("field"), ed_isbn.alias("values")),
        F.struct(F.lit(vocab.PUBLICATION_DATE).alias("field"), ed_dates.alias("values")),
        F.struct(F.lit(vocab.EDITIONS).alias("field"), F.concat(ed_names, ed_isbn, ed_dates).alias("values")),
    )
    return (records.select("id", F.inline(per_field))
            .select("id", "field", F.posexplode("values").alias("value_idx", "value"))
            .select("id", "field", F.col("value_idx").cast("int"), "value"))


def word_occurrences(fields: DataFrame) -> DataFrame:
    """(field, id, term, position) for every word; position = value_idx * 2^32 + offset."""
    return fields.select(
        "field", "id", "value_idx", F.posexplode(words(F.col("value"))).alias("offset", "term")
    ).select(
        "field", "id", "term",
        (F.shiftleft(F.col("value_idx").cast("bigint"), vocab.POSITION_SHIFT) + F.col("offset")).alias("position"),
    )


def build_postings(fields: DataFrame) -> DataFrame:
    """(field, term, id, tf, positions, dl): one row per word of a book's field.

    ``dl``, the book's word count in the field, is kept beside each posting so that
    scoring a match needs no join to the length table.
    """
    occ = word_occurrences(fields)
    postings = occ.groupBy("field", "term", "id").agg(
        F.count(F.lit(1)).cast("int").alias("tf"),
        F.sort_array(F.collect_list("position")).alias("positions"),
    )
    dl = F.sum("tf").over(Window.partitionBy("field", "id"))
    return postings.select("field", "term", "id", "tf", "positions", dl.alias("dl"))


def doc_lengths(postings: DataFrame) -> DataFrame:
    """(field, id, dl): words over all of a book's values in the field."""
    return postings.groupBy("field", "id").agg(F.sum("tf").alias("dl"))


def term_stats(postings: DataFrame) -> DataFrame:
    """(field, term, df): distinct books whose field contains the term."""
    return postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))


def field_stats(lengths: DataFrame) -> DataFrame:
    """(field, n_docs, sum_dl, avgdl) per field with at least one word."""
    return lengths.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("dl").alias("sum_dl")
    ).select("field", "n_docs", "sum_dl", (F.col("sum_dl") / F.col("n_docs")).alias("avgdl"))


def add_term_stats(counts: DataFrame) -> DataFrame:
    """(field, term, df) from partial counts, which are negative for removed records; terms without books go."""
    return counts.groupBy("field", "term").agg(F.sum("df").alias("df")).where("df > 0")


def add_field_stats(counts: DataFrame) -> DataFrame:
    """(field, n_docs, sum_dl, avgdl) from partial counts, as :func:`add_term_stats`."""
    sums = counts.groupBy("field").agg(F.sum("n_docs").alias("n_docs"), F.sum("sum_dl").alias("sum_dl")).where("n_docs > 0")
    return sums.withColumn("avgdl", F.col("sum_dl") / F.col("n_docs"))


def top_terms(stats: DataFrame, postings: DataFrame, k: int = 100) -> DataFrame:
    """Per field, the ``k`` terms of largest df (ties by term), with their total tf."""
    ranked = top_k_per_group(stats, ["field"], [F.desc("df"), F.asc("term")], k, salt_col="term")
    totals = postings.join(ranked.select("field", "term"), ["field", "term"], "left_semi").groupBy(
        "field", "term").agg(F.sum("tf").alias("total_tf"))
    return ranked.join(totals, ["field", "term"]).select("field", "rank", "term", "df", "total_tf")


# Reference SQL (DuckDB) over the ``catalog_feed`` table: the indexed records and
# the index tables built from them.  Words are matched by the same pattern.
INDEXED_RECORDS_SQL = """
SELECT * FROM catalog_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at, batch_no) = 1
"""

FIELDS_SQL = """
WITH r AS (
    SELECT id, names, descriptions, first_published, authors, genres,
           list_filter(coalesce(editions, []), lambda e: e IS NOT NULL) AS eds
    FROM records
),
v AS (
    SELECT id,
           list_filter(coalesce(names, []::VARCHAR[]), lambda x: x IS NOT NULL) AS names,
           list_filter(coalesce(descriptions, []::VARCHAR[]), lambda x: x IS NOT NULL) AS descriptions,
           list_filter(coalesce(first_published, []::VARCHAR[]), lambda x: x IS NOT NULL) AS first_published,
           list_filter(coalesce(authors, []::VARCHAR[]), lambda x: x IS NOT NULL) AS authors,
           list_filter(coalesce(genres, []::VARCHAR[]), lambda x: x IS NOT NULL) AS genres,
           flatten(list_transform(eds, lambda e: list_filter(coalesce(e.names, []::VARCHAR[]), lambda x: x IS NOT NULL)))
               AS ed_names,
           flatten(list_transform(eds, lambda e: list_filter(coalesce(e.isbn13, []::VARCHAR[]), lambda x: x IS NOT NULL)))
               AS ed_isbn,
           flatten(list_transform(eds, lambda e: list_filter(coalesce(e.publication_dates, []::VARCHAR[]),
                                                             lambda x: x IS NOT NULL))) AS ed_dates
    FROM r
),
per_field AS (
    SELECT id, unnest([
        {'field': 'id', 'vals': [id]},
        {'field': 'type.object.name', 'vals': names || ed_names},
        {'field': 'common.topic.description', 'vals': descriptions},
        {'field': 'book.written_work.date_of_first_publication', 'vals': first_published},
        {'field': 'book.written_work.author', 'vals': authors},
        {'field': 'book.book.genre', 'vals': genres},
        {'field': 'media_common.cataloged_instance.isbn13', 'vals': ed_isbn},
        {'field': 'book.book_edition.publication_date', 'vals': ed_dates},
        {'field': 'book.book.editions', 'vals': ed_names || ed_isbn || ed_dates}]) AS fv
    FROM v
)
SELECT id, fv.field AS field, CAST(i - 1 AS INTEGER) AS value_idx, fv.vals[i] AS value
FROM per_field, generate_series(1, len(fv.vals)) AS g(i)
"""

POSTINGS_SQL = r"""
WITH w AS (
    SELECT id, field, value_idx,
           regexp_extract_all(lower(value), '[\p{L}\p{N}][\p{L}\p{M}\p{N}_]*') AS ws
    FROM fields
),
occ AS (
    SELECT id, field, ws[i] AS term, CAST(value_idx AS BIGINT) * 4294967296 + (i - 1) AS position
    FROM w, generate_series(1, len(ws)) AS g(i)
)
SELECT field, term, id, CAST(count(*) AS INTEGER) AS tf, list_sort(list(position)) AS positions
FROM occ GROUP BY field, term, id
"""

DOC_LENGTHS_SQL = """
SELECT field, id, CAST(sum(tf) AS BIGINT) AS dl FROM postings GROUP BY field, id
"""

TERM_STATS_SQL = """
SELECT field, term, count(*) AS df FROM postings GROUP BY field, term
"""

FIELD_STATS_SQL = """
SELECT field, count(*) AS n_docs, CAST(sum(dl) AS DOUBLE) / count(*) AS avgdl FROM doc_lengths GROUP BY field
"""

TOP_TERMS_SQL = """
SELECT field, CAST(rank AS INTEGER) AS rank, term, df, total_tf FROM (
    SELECT field, term, count(*) AS df, CAST(sum(tf) AS BIGINT) AS total_tf,
           row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, term) AS rank
    FROM postings GROUP BY field, term
) WHERE rank <= 100
"""


def approx_top_terms(postings: DataFrame, k: int = 100) -> DataFrame:
    """Per field, the ``k`` most widespread words with their document frequency as ``df_est``.

    Every posting is counted.  Most words occur in a handful of books, where an estimate
    within a few per cent is the count itself, and partial counts keep the shuffle at
    one row per word and task.
    """
    counts = postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    best = top_k_per_group(counts, ["field"], [F.desc("df"), F.asc("term")], k, salt_col="term")
    return best.select("field", "term", F.col("df").cast("double").alias("df_est"))
