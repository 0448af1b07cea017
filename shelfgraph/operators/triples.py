"""Operators on parsed triples: selection, de-duplication, previews and profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph import vocab

STATEMENT_KEY = ["subject", "predicate", "object", "is_literal", "lang", "datatype"]


def subjects_of_type(triples: DataFrame, entity_type: str) -> DataFrame:
    """Distinct ids with a ``type.object.type`` triple whose IRI object is ``entity_type``."""
    return (triples.where((F.col("predicate") == vocab.TYPE) & (F.col("object") == entity_type)
                          & ~F.col("is_literal"))
            .select(F.col("subject").alias("id")).distinct())


def english(col: str = "lang") -> Column:
    """Language tag exactly 'en' (not 'EN', not 'en-GB')."""
    return F.col(col) == vocab.ENGLISH


def names_in(triples: DataFrame, lang: str = vocab.ENGLISH) -> DataFrame:
    """(subject, name) for every ``type.object.name`` literal in one language, distinct."""
    return filter_language(triples, vocab.NAME, lang).select("subject", F.col("object").alias("name")).distinct()


def filter_language(triples: DataFrame, predicate: str, lang: str = vocab.ENGLISH) -> DataFrame:
    """One predicate's literal values in one language (tag compared exactly)."""
    return triples.where((F.col("predicate") == predicate) & F.col("is_literal") & (F.col("lang") == lang))


def select_attributes(triples: DataFrame, plain: Sequence[str], text: Sequence[str] = (),
                      lang: str = vocab.ENGLISH) -> DataFrame:
    """Triples of the ``plain`` predicates, and of the ``text`` predicates in language ``lang`` only."""
    pred = F.col("predicate")
    return triples.where(pred.isin(list(plain)) | (pred.isin(list(text)) & F.col("is_literal") & (F.col("lang") == lang)))


def typed_entities(triples: DataFrame, pattern: str) -> DataFrame:
    """(id, entity_type) for every type of an entity whose name contains ``pattern``."""
    return (triples.where((F.col("predicate") == vocab.TYPE) & F.col("object").contains(pattern))
            .select(F.col("subject").alias("id"), F.col("object").alias("entity_type")).distinct())


def dedup_triples(triples: DataFrame) -> DataFrame:
    """Distinct statements with how often each occurs and its first line number."""
    return triples.groupBy(*STATEMENT_KEY).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("line_no").alias("first_line_no"),
    )


def shorten_predicates(triples: DataFrame) -> DataFrame:
    """Each predicate, its short form without a leading ``type.<word>.``, and its row count."""
    return triples.groupBy("predicate").agg(F.count(F.lit(1)).alias("triples")).select(
        "predicate",
        F.regexp_replace("predicate", r"^type\.[A-Za-z0-9_]+\.", "").alias("short_name"),
        "triples",
    )


def subjects_matching(triples: DataFrame, patterns: Sequence[str] = vocab.LOOSE_TYPE_PATTERNS) -> DataFrame:
    """Subjects with any triple whose object text contains a match of one of ``patterns``.

    Each pattern becomes one partial-aggregated flag per subject, so the plan is a
    single aggregation with no explode.
    """
    patterns = list(dict.fromkeys(patterns))
    flags = [F.max(F.col("object").rlike(p)).alias(f"_m{i}") for i, p in enumerate(patterns)]
    any_match = F.col("object").rlike("|".join(f"(?:{p})" for p in patterns))
    matched = F.array_sort(F.array_compact(F.array(
        *[F.when(F.col(f"_m{i}"), F.lit(p)) for i, p in enumerate(patterns)])))
    return (triples.where(any_match).groupBy("subject").agg(*flags)
            .select("subject", matched.alias("matched")))


def preview(triples: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` triples in (subject, predicate, object, line_no) order, numbered from 1."""
    order = ["subject", "predicate", "object", "line_no"]
    top = triples.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("ord"),
        "line_no", "subject", "predicate", "object", "lang", "datatype",
    )


def predicate_profile(triples: DataFrame) -> DataFrame:
    """Per predicate: rows, distinct subjects and objects, literals, English rows, longest object."""
    return triples.groupBy("predicate").agg(
        F.count(F.lit(1)).alias("triples"),
        F.countDistinct("subject").alias("subjects"),
        F.countDistinct("object").alias("objects"),
        F.count(F.when(F.col("is_literal"), 1)).alias("literals"),
        F.count(F.when(english(), 1)).alias("english"),
        F.max(F.length("object")).cast("int").alias("max_object_chars"),
    )


def approx_predicate_profile(triples: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per predicate: exact rows and HLL-sketch estimates of distinct subjects and objects.

    A sketch with 2^14 buckets has a relative standard error under 1%, and counts
    small sets exactly; partial sketches merge across partitions.
    """
    return triples.groupBy("predicate").agg(
        F.count(F.lit(1)).alias("triples"),
        F.hll_sketch_estimate(F.hll_sketch_agg("subject", lg_k)).cast("double").alias("subjects_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg("object", lg_k)).cast("double").alias("objects_est"),
    )


def language_tag_counts(triples: DataFrame) -> DataFrame:
    """Literals per (predicate, language tag), tags compared exactly, with distinct subjects."""
    return triples.where(F.col("is_literal")).groupBy("predicate", "lang").agg(
        F.count(F.lit(1)).alias("literals"),
        F.countDistinct("subject").alias("subjects"),
    )


# Reference SQL (DuckDB) over a ``triples`` view holding the parsed dump.
DEDUP_TRIPLES_SQL = """
SELECT subject, predicate, object, is_literal, lang, datatype,
       count(*) AS occurrences, min(line_no) AS first_line_no
FROM triples GROUP BY subject, predicate, object, is_literal, lang, datatype
"""

SHORTEN_PREDICATES_SQL = r"""
SELECT predicate, regexp_replace(predicate, '^type\.[A-Za-z0-9_]+\.', '') AS short_name, count(*) AS triples
FROM triples GROUP BY predicate
"""

SUBJECTS_MATCHING_TYPES_SQL = r"""
SELECT subject, list_sort(list(DISTINCT p)) AS matched
FROM triples, (VALUES ('book\.book_edition'), ('book\.author'), ('book\.book\.genre')) AS pats(p)
WHERE regexp_matches(object, p)
GROUP BY subject
"""

PREVIEW_TRIPLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY subject, predicate, object, line_no) AS INTEGER) AS ord,
       line_no, subject, predicate, object, lang, datatype
FROM triples QUALIFY ord <= 20
"""

PREDICATE_PROFILE_SQL = """
SELECT predicate, count(*) AS triples, count(DISTINCT subject) AS subjects, count(DISTINCT object) AS objects,
       count(*) FILTER (WHERE is_literal) AS literals, count(*) FILTER (WHERE lang = 'en') AS english,
       CAST(max(length(object)) AS INTEGER) AS max_object_chars
FROM triples GROUP BY predicate
"""

LANGUAGE_TAG_COUNTS_SQL = """
SELECT predicate, lang, count(*) AS literals, count(DISTINCT subject) AS subjects
FROM triples WHERE is_literal GROUP BY predicate, lang
"""
