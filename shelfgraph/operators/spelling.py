"""Spelling suggestions for searched words that no indexed book has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.functions.text import words

MAX_EDITS = 2
#: Characters of a word that its keys are made of; longer words with equal beginnings share keys.
KEY_LENGTH = 16


def _with_one_less(word: Column) -> Column:
    """``word`` and all strings that leave out one of its characters."""
    return F.transform(F.sequence(F.lit(0), F.length(word)),
                       lambda i: F.concat(F.substring(word, F.lit(1), i), F.substring(word, i + 2, F.lit(KEY_LENGTH))))


def _keys(term: Column) -> Column:
    """Hashes of the beginning of ``term`` with up to ``MAX_EDITS`` characters left out.

    Words within ``MAX_EDITS`` edits of each other have a key in common: without the edited characters they are equal.
    """
    left = F.array(F.substring(term, 1, KEY_LENGTH))
    for _ in range(MAX_EDITS):
        left = F.array_distinct(F.flatten(F.transform(left, _with_one_less)))
    return left


def missing_words(requests: DataFrame, term_stats: DataFrame, field_stats: DataFrame) -> DataFrame:
    """(field, word, requests): searched words that the field has in no book, and how many requests hold each.

    Fields count as logged; those without any indexed text, and null fields or queries, are left out.
    """
    logged = requests.join(F.broadcast(field_stats.select("field")), "field", "left_semi")
    searched = (logged.select("field", F.explode(F.array_distinct(words(F.col("query")))).alias("word"))
                .groupBy("field", "word").agg(F.count("*").alias("requests")))
    return searched.join(term_stats.select("field", F.col("term").alias("word")), ["field", "word"], "left_anti")


def suggest_spellings(requests: DataFrame, term_stats: DataFrame, field_stats: DataFrame) -> DataFrame:
    """(field, word, requests, suggestion, edits, df) for each of :func:`missing_words`.

    The suggestion is the field's term with the fewest edits, at most ``MAX_EDITS``; then the one in most books, then
    the smallest.  It is null where no term is that near.  Terms and words meet on shared keys and lengths, and
    only those that meet are compared.
    """
    missing = missing_words(requests, term_stats, field_stats)
    lengths = F.sequence(F.length("word") - MAX_EDITS, F.length("word") + MAX_EDITS)
    asked = missing.select("field", "word", F.explode(_keys(F.col("word"))).alias("part")).select(
        "field", "word", F.explode(lengths).alias("n"), "part")
    asked = asked.select("field", "word", F.xxhash64("field", "n", "part").alias("key"))
    known = term_stats.select("field", "term", "df", F.explode(_keys(F.col("term"))).alias("part")).select(
        "field", "term", "df", F.xxhash64("field", F.length("term"), "part").alias("key"))
    edits = F.levenshtein(F.col("word"), F.col("term"), MAX_EDITS)
    # Neither side is small: each word and term has up to hundreds of keys, which size estimates leave out.
    near = known.join(asked.hint("shuffle_merge"), ["key", "field"]).select("field", "word", "term", "df", edits.alias("edits")).where("edits >= 0")
    best = near.groupBy("field", "word").agg(F.min(F.struct("edits", (-F.col("df")).alias("few"), "term")).alias("best"))
    return missing.join(best, ["field", "word"], "left").select(
        "field", "word", "requests", F.col("best.term").alias("suggestion"), F.col("best.edits").alias("edits"), (-F.col("best.few")).alias("df"))


# Reference SQL (DuckDB) over ``search_requests`` and the index views ``term_stats`` and ``field_stats``.
SUGGEST_SPELLINGS_SQL = r"""
WITH searched AS (
    SELECT field, word, count(*) AS requests FROM (
        SELECT field, unnest(list_distinct(regexp_extract_all(lower(query), '[\p{L}\p{N}][\p{L}\p{M}\p{N}_]*'))) AS word
        FROM search_requests WHERE field IN (SELECT field FROM field_stats))
    GROUP BY field, word
),
missing AS (SELECT s.* FROM searched s ANTI JOIN term_stats t ON t.field = s.field AND t.term = s.word)
SELECT m.field, m.word, m.requests, t.term AS suggestion, CAST(levenshtein(m.word, t.term) AS INTEGER) AS edits, t.df
FROM missing m LEFT JOIN term_stats t
    ON t.field = m.field AND abs(len(t.term) - len(m.word)) <= 2 AND levenshtein(m.word, t.term) <= 2
QUALIFY row_number() OVER (PARTITION BY m.field, m.word ORDER BY edits, t.df DESC, t.term) = 1
"""
