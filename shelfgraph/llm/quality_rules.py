"""Document quality rules: a table of thresholds compiled into one projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.text import let, words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the", "and", "of", "to", "in", "is", "that", "for", "it", "was", "with", "on", "be", "at", "by",
              "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "ein", "eine", "für", "nicht",
              "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "dans", "pour", "du",
              "el", "los", "las", "y", "en", "una", "con", "por", "se", "del")

#: Languages that these words belong to; texts in others are not judged by them.
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")

#: (rule, measure, per, least, most): the measure divided by ``per`` must lie in the range.
THRESHOLDS = (
    ("word_length", "word_chars", "n_words", 2.0, 20.0),
    ("symbols", "n_symbols", "n_words", 0.0, 0.2),
    ("stop_words", "n_stop_words", "n_words", 0.02, 1.0),
    ("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.5),
)
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"
WINDOW = 8


def repeated_words(tokens: Column) -> Column:
    """How many words lie in ``WINDOW``-word windows that occur twice or more."""
    def covered(windows: Column) -> Column:
        order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twice = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        def total(p: Column) -> Column:
            own = F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW))))
            return F.aggregate(own, F.lit(0), lambda a, x: a + x)

        return let(let(order, starts), total)

    def count(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)),
                              lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))

    # The later of two equal windows brings no new word, whether or not they overlap.
    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(
        let(F.transform(tokens, lambda w: F.xxhash64(w)),
            lambda h: F.when(F.size(F.array_distinct(h)) > F.size(h) - WINDOW, 0).otherwise(count(h))))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     thresholds: tuple = THRESHOLDS, lang_col: str = "lang") -> DataFrame:
    """Measure every whole text and judge it by ``thresholds``; one row per row of ``docs``.

    Returns the id, the measures (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words),
    base_failed (under 20 words, or over 30 % of them in repeated 8-word windows), kept,
    and failed_rules (names of the thresholds missed).  A null or blank text has no words
    and fails.  Stop words are asked for only where the language has a list, or is null.
    No row is moved between tasks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0)

    def measured(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))).alias("n_stop_words"))

    language = F.lower(F.regexp_extract(lang_col, "^[A-Za-z]*", 0))
    row = docs.select(
        F.col(id_col), F.coalesce(language.isin(*STOP_WORD_LANGUAGES), F.lit(True)).alias("has_list"), let(words(text), measured).alias("w"),
        (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d"))).alias("l"))
    row = row.select(id_col, "has_list", "w.*", "n_symbols", (F.col("l.n") - F.col("l.d")).cast("long").alias("n_dup_lines"),
                     F.col("l.n").alias("n_lines"))
    failed = F.array_compact(F.array(*[
        F.when(~(F.col(part) / F.greatest(F.col(per), F.lit(1))).between(least, most)
               & (F.col("has_list") if part == "n_stop_words" else F.lit(True)), name)
        for name, part, per, least, most in thresholds]))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return row.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
                      (~base & (F.size(failed) == 0)).alias("kept"), failed.alias("failed_rules"))
