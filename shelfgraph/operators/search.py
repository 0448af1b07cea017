"""Search operators over the index: term, any-word, phrase, proximity, boolean and more.

Every operator returns ``hits`` (id, score).  A single search first tokenizes its
text with the index's own word rule (a one-row Spark job), then filters postings
by literal field and terms, so the scan reads only that field's folder and
Parquet skips row groups by term.  Scoring joins one row per query term
(``term_stats``) and one per field (``field_stats``), both broadcast.

The matching itself is written once over a table of queries (``keys`` identify a
query): a single search is a one-query table, and ``operators.requests`` passes a
whole request log through the same functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgraph import vocab
from shelfgraph.functions.patterns import is_valid_pattern
from shelfgraph.functions.scoring import bm25, idf
from shelfgraph.functions.text import term_bucket, words
from shelfgraph.sources.index_store import MAX_BUCKETS, Index

HITS_SCHEMA = "id string, score double"
QUERY_TERMS_SCHEMA = "field string, qpos int, term string, n_words int"


def empty_hits(index: Index) -> DataFrame:
    return index.spark.createDataFrame([], HITS_SCHEMA)


def query_words(index: Index, text: str | None) -> list[str]:
    """The words of ``text`` by the index's word rule, in order (repeats kept)."""
    return [w for w, _ in query_words_and_buckets(index, text)]


def query_words_and_buckets(index: Index, text: str | None) -> list[tuple[str, int]]:
    """(word, bucket in an index of ``MAX_BUCKETS``) for each word of ``text``, from one one-row Spark job."""
    if text is None:
        return []
    row = index.spark.range(1).select(words(F.lit(text)).alias("w")).select(
        "w", F.transform("w", lambda x: term_bucket(x, MAX_BUCKETS)).alias("b")).first()
    return list(zip(row.w or [], row.b or []))


def score_postings(postings: DataFrame, term_stats: DataFrame, field_stats: DataFrame) -> DataFrame:
    """Postings (with ``dl``) plus their term's ``idf`` and BM25 ``score``."""
    joined = (postings.join(term_stats.select("field", "term", "df"), ["field", "term"])
              .join(F.broadcast(field_stats.select("field", "n_docs", "avgdl")), "field"))
    w = idf(F.col("df"), F.col("n_docs"))
    return joined.select("field", "term", "id", "tf", "positions", "dl", "avgdl",
                         w.alias("idf"), bm25(w, F.col("tf"), F.col("dl"), F.col("avgdl")).alias("score"))


def scored_terms(index: Index, field: str, words_and_buckets: Sequence[tuple[str, int]]) -> DataFrame:
    """Scored postings of the given words of one field, reading only their folders."""
    pairs = list(dict.fromkeys(words_and_buckets))
    terms, buckets = [w for w, _ in pairs], [b for _, b in pairs]
    postings = index.postings_of(field, terms, buckets)
    stats = index.term_stats_of(field, terms, buckets)
    return score_postings(postings, F.broadcast(stats), index.field_stats())


def any_word_hits(scored: DataFrame, query_terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, id, score): per query, the sum of the scores of its distinct matched words."""
    distinct_terms = query_terms.select(*keys, "field", "term").distinct()
    return (distinct_terms.join(scored, ["field", "term"])
            .groupBy(*keys, "id").agg(F.sum("score").alias("score")))


def _occurrences(scored: DataFrame, query_terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per occurrence of a query word in a book that holds every word of its query.

    Books are first cut to those containing all of a query's words (each query
    position matches at most one posting per book, so counting rows counts the
    positions found, before any position is expanded), so the
    positions of a common word are only expanded where the rarer words occur too.
    """
    matched = query_terms.join(scored, ["field", "term"])
    complete = (matched.groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("found"), F.first("n_words").alias("m"))
                .where(F.col("found") == F.col("m")).select(*keys, "id"))
    occ = matched.join(complete, [*keys, "id"], "left_semi").select(
        *keys, "id", "qpos", "n_words", "idf", "dl", "avgdl", F.explode("positions").alias("position"))
    return occ.select(
        *keys, "id", "qpos", "n_words", "idf", "dl", "avgdl",
        F.shiftright(F.col("position"), vocab.POSITION_SHIFT).alias("value_idx"),
        F.col("position").bitwiseAND(F.lit(vocab.OFFSET_MASK)).alias("offset"))


def _phrase_score(grouped: DataFrame, keys: Sequence[str]) -> DataFrame:
    return grouped.select(*keys, "id", bm25(F.col("idf_sum"), F.col("pf"), F.col("dl"), F.col("avgdl")).alias("score"))


def phrase_hits(scored: DataFrame, query_terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, id, score) for phrases: every word i at offset p + i of one value.

    ``query_terms`` has one row per word of each phrase (qpos from 0, repeats kept,
    ``n_words`` the phrase length).  A start is complete when all ``n_words`` words
    are found at it; ``pf`` counts complete starts, and the phrase's idf is the sum
    of its words' idf, collected along the way.
    """
    occ = _occurrences(scored, query_terms, keys).where(F.col("offset") >= F.col("qpos"))
    starts = occ.groupBy(*keys, "id", "value_idx", (F.col("offset") - F.col("qpos")).alias("start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("idf").alias("idf_sum"), F.first("n_words").alias("m"),
        F.first("dl").alias("dl"), F.first("avgdl").alias("avgdl"))
    per_book = starts.where(F.col("n") == F.col("m")).groupBy(*keys, "id").agg(
        F.count(F.lit(1)).alias("pf"), F.first("idf_sum").alias("idf_sum"),
        F.first("dl").alias("dl"), F.first("avgdl").alias("avgdl"))
    return _phrase_score(per_book, keys)


def near_hits(scored: DataFrame, query_terms: DataFrame, keys: Sequence[str], slop: int) -> DataFrame:
    """(keys, id, score) for proximity: words within ``slop`` positions of their phrase place.

    With d_i = offset_i - i, an occurrence p of the first word matches when some
    window [L, L + slop] with p - slop <= L <= p holds a d_i of every other word in
    the same value.  Windows are enumerated per occurrence (slop + 1 each), so the
    work grows with slop times the occurrences, never with pairs of occurrences.
    """
    occ = _occurrences(scored, query_terms, keys).select(
        *keys, "id", "qpos", "n_words", "idf", "dl", "avgdl", "value_idx",
        (F.col("offset") - F.col("qpos")).alias("d"))
    windows = F.sequence(F.col("d") - F.lit(slop), F.col("d"))
    others = occ.where(F.col("qpos") > 0).select(*keys, "id", "value_idx", "qpos", "n_words",
                                                 F.explode(windows).alias("L")).distinct()
    valid = (others.groupBy(*keys, "id", "value_idx", "L")
             .agg(F.count(F.lit(1)).alias("n"), F.first("n_words").alias("m"))
             .where(F.col("n") == F.col("m") - 1).select(*keys, "id", "value_idx", "L"))
    firsts = occ.where(F.col("qpos") == 0).select(*keys, "id", "value_idx", "d", "dl", "avgdl",
                                                  F.explode(windows).alias("L"))
    matched = firsts.join(valid, [*keys, "id", "value_idx", "L"], "left_semi").select(
        *keys, "id", "value_idx", "d", "dl", "avgdl").distinct()
    idf_sum = (occ.select(*keys, "id", "qpos", "idf").distinct()
               .groupBy(*keys, "id").agg(F.sum("idf").alias("idf_sum")))
    per_book = matched.groupBy(*keys, "id").agg(
        F.count(F.lit(1)).alias("pf"), F.first("dl").alias("dl"), F.first("avgdl").alias("avgdl"))
    per_book = per_book.join(idf_sum, [*keys, "id"])
    return _phrase_score(per_book, keys)


def _one_query(index: Index, field: str, w: Sequence[str]) -> DataFrame:
    return F.broadcast(index.spark.createDataFrame(
        [(field, i, t, len(w)) for i, t in enumerate(w)], QUERY_TERMS_SCHEMA))


def match_term(index: Index, field: str, term: str) -> DataFrame:
    """Books whose ``field`` contains the single word ``term`` (lower-cased), BM25-scored."""
    wb = query_words_and_buckets(index, term)
    if term is None or len(wb) != 1 or wb[0][0] != term.lower():
        return empty_hits(index)
    return scored_terms(index, field, wb).select("id", "score")


def match_any(index: Index, field: str, text: str) -> DataFrame:
    """Books containing any word of ``text``; scores of the distinct matched words add."""
    wb = query_words_and_buckets(index, text)
    if not wb:
        return empty_hits(index)
    w = [x for x, _ in wb]
    return any_word_hits(scored_terms(index, field, wb), _one_query(index, field, w), [])


def match_phrase(index: Index, field: str, text: str) -> DataFrame:
    """Books where the words of ``text`` occur adjacent and in order within one value."""
    wb = query_words_and_buckets(index, text)
    if not wb:
        return empty_hits(index)
    w = [x for x, _ in wb]
    return phrase_hits(scored_terms(index, field, wb), _one_query(index, field, w), [])


def match_near(index: Index, field: str, text: str, slop: int) -> DataFrame:
    """Books where the words of ``text`` occur in order, each displaced by at most ``slop``."""
    if slop < 0:
        raise ValueError("slop must be >= 0")
    wb = query_words_and_buckets(index, text)
    if not wb:
        return empty_hits(index)
    w = [x for x, _ in wb]
    scored = scored_terms(index, field, wb)
    if len(w) == 1:
        return scored.select("id", "score")
    return near_hits(scored, _one_query(index, field, w), [], slop)


def match_boolean(must: Sequence[DataFrame] = (), should: Sequence[DataFrame] = (),
                  must_not: Sequence[DataFrame] = ()) -> DataFrame:
    """Combine hit sets: all ``must``, none of ``must_not`` and, when ``must`` is empty, any ``should``.

    Without ``must`` and ``should`` there are no hits.
    The score is the sum of the matched ``must`` and ``should`` scores.  All clauses
    are unioned with a tag and resolved by one aggregation on id.
    """
    clauses = [(c, "must") for c in must] + [(c, "should") for c in should] + [(c, "not") for c in must_not]
    if not must and not should:
        if clauses:
            return clauses[0][0].limit(0).select("id", F.lit(0.0).alias("score"))
        return SparkSession.active().createDataFrame([], "id string, score double")
    tagged = [c.select("id", F.col("score").cast("double").alias("score"), F.lit(kind).alias("kind"),
                       F.lit(i).alias("clause")) for i, (c, kind) in enumerate(clauses)]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    kind = F.col("kind")
    agg = union.groupBy("id").agg(
        F.countDistinct(F.when(kind == "must", F.col("clause"))).alias("n_must"),
        F.count(F.when(kind == "should", 1)).alias("n_should"),
        F.max(kind == "not").alias("excluded"),
        F.sum(F.when(kind != "not", F.col("score"))).alias("score"))
    cond = (F.col("n_must") == len(must)) if must else (F.col("n_should") > 0)
    return agg.where(cond & ~F.col("excluded")).select("id", "score")


def match_fields(index: Index, texts: Mapping[str, str], weights: Mapping[str, float] | None = None) -> DataFrame:
    """Any-word matches over several fields, each weighted (default 1), summed per book."""
    weights = dict(weights or {})
    parts = [match_any(index, f, t).select("id", (F.col("score") * F.lit(float(weights.get(f, 1.0)))).alias("score"))
             for f, t in texts.items()]
    if not parts:
        return empty_hits(index)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("id").agg(F.sum("score").alias("score"))


def _constant_hits(index: Index, field: str, term_filter) -> DataFrame:
    """Books with any term of ``field`` selected by ``term_filter``; score 1.0."""
    terms = index.with_buckets(index.term_stats().where((F.col("field") == field) & term_filter).select("term"))
    postings = index.postings_with_lengths(with_bucket=True).where(F.col("field") == field)
    return (postings.join(terms, ["tb", "term"], "left_semi").select("id").distinct()
            .select("id", F.lit(1.0).alias("score")))


def wildcard_to_like(pattern: str) -> str:
    """'*' -> any run, '?' -> one character; '%', '_' and '\\' match themselves."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def match_wildcard(index: Index, field: str, pattern: str) -> DataFrame:
    """Books with a word of ``field`` matching a wildcard pattern (lower-cased); score 1.0."""
    p = pattern.lower()
    body = p[:-1]
    if p.endswith("*") and not any(c in body for c in "*?"):
        cond = F.col("term").startswith(body)
    else:
        cond = F.col("term").like(wildcard_to_like(p))
    return _constant_hits(index, field, cond)


def pattern_compiles(index: Index, pattern: str) -> bool:
    return bool(index.spark.range(1).select(is_valid_pattern(F.lit(pattern)).alias("ok")).first().ok)


def match_regexp(index: Index, field: str, pattern: str) -> DataFrame:
    """Books with a word of ``field`` matched in full by ``pattern``; invalid patterns match nothing."""
    if pattern is None or not pattern_compiles(index, pattern):
        return empty_hits(index)
    return _constant_hits(index, field, F.col("term").rlike(f"^(?:{pattern})$"))


def match_range(index: Index, field: str, lo: str | None, hi: str | None,
                include_lo: bool = True, include_hi: bool = True) -> DataFrame:
    """Books with a word of ``field`` in a code-point range (either end may be open); score 1.0."""
    term = F.col("term")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((term >= lo) if include_lo else (term > lo))
    if hi is not None:
        cond = cond & ((term <= hi) if include_hi else (term < hi))
    return _constant_hits(index, field, cond)


def match_fuzzy(index: Index, field: str, term: str, max_edits: int = 2) -> DataFrame:
    """Books with a word within ``max_edits`` edits of ``term``, scored by their best variant."""
    if not 0 <= max_edits <= 2:
        raise ValueError("max_edits must be 0, 1 or 2")
    t = term.lower()
    stats = index.term_stats().where(F.col("field") == field)
    variants = stats.where(
        (F.abs(F.length("term") - F.lit(len(t))) <= max_edits)
        & (F.levenshtein(F.col("term"), F.lit(t), max_edits) >= 0)
    ).select("field", "term", "df")
    postings = index.postings_with_lengths(with_bucket=True).where(F.col("field") == field).join(
        index.with_buckets(variants.select("term")), ["tb", "term"], "left_semi").drop("tb")
    scored = score_postings(postings, variants, index.field_stats())
    return scored.groupBy("id").agg(F.max("score").alias("score"))


def match_all(index: Index) -> DataFrame:
    """Every indexed book (a value in field ``id``), score 1.0."""
    return (index.fields().where(F.col("field") == vocab.ID_FIELD).select("id").distinct()
            .select("id", F.lit(1.0).alias("score")))


def match_all_except(index: Index, field: str, text: str) -> DataFrame:
    """Every indexed book except those matching ``match_any(field, text)``; score 1.0."""
    return match_all(index).join(match_any(index, field, text), "id", "left_anti")


def rank_hits(hits: DataFrame, k: int = vocab.DEFAULT_K) -> DataFrame:
    """The best ``k`` hits: scores rounded to 6 places, then score descending, id ascending."""
    return hits.select("id", F.round("score", 6).alias("score")).orderBy(F.desc("score"), F.asc("id")).limit(k)


def stored_values(fields: DataFrame, ids: DataFrame) -> DataFrame:
    """Per id in ``ids``: each stored field's values sorted (repeats kept), [] when none."""
    wanted = fields.where(F.col("field").isin(*vocab.STORED_FIELDS)).join(F.broadcast(ids.select("id")), "id")
    field = F.col("field")
    agg = wanted.groupBy("id").agg(*[
        F.array_sort(F.collect_list(F.when(field == f, F.col("value")))).alias(c)
        for f, c in vocab.STORED_FIELDS.items()])
    empty = F.array().cast("array<string>")
    return ids.join(agg, "id", "left").select(
        *ids.columns, *[F.coalesce(F.col(c), empty).alias(c) for c in vocab.STORED_FIELDS.values()])


def search_books(index: Index, field: str, text: str, phrase: bool = False, k: int = vocab.DEFAULT_K) -> DataFrame:
    """Ranked books for one search with their stored fields: rank, id, score, names, ...

    The best ``k`` hits are computed first and brought to the driver (at most ``k``
    rows); stored fields are then read only from those ids' bucket folders, where
    Parquet skips row groups by id.
    """
    hits = match_phrase(index, field, text) if phrase else match_any(index, field, text)
    top = (rank_hits(hits, k).withColumn("ib", term_bucket(F.col("id"), MAX_BUCKETS))
           .orderBy(F.desc("score"), F.asc("id")).collect())
    spark = index.spark
    ranked = spark.createDataFrame([(i + 1, r.id, r.score) for i, r in enumerate(top)],
                                   "rank int, id string, score double")
    ids = [r.id for r in top]
    fields = index.stored_fields_of(list(vocab.STORED_FIELDS), [r.ib for r in top]).where(F.col("id").isin(ids))
    return stored_values(fields, ranked).orderBy("rank")


def search_results_json(results: DataFrame) -> DataFrame:
    """(rank, id, json): each hit as the JSON document the search console prints."""
    doc = F.struct(F.array(F.col("id")).alias(vocab.ID_FIELD),
                   *[F.col(c).alias(f) for f, c in vocab.STORED_FIELDS.items()])
    return results.select("rank", "id", F.to_json(doc).alias("json"))


def count_hits(hits: DataFrame, k: int = vocab.DEFAULT_K) -> DataFrame:
    """(total, returned): the true number of hits and how many the ``k`` limit returns."""
    return hits.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.least(F.col("total"), F.lit(k).cast("bigint")).alias("returned"))


# Reference SQL (DuckDB) for one-word and any-word searches over the ``postings``,
# ``doc_lengths``, ``term_stats`` and ``field_stats`` views; {field} and {terms}
# are filled in by the caller.
TERM_SCORES_SQL = """
SELECT p.id, p.term,
       ln(1 + (fs.n_docs - ts.df + 0.5) / (ts.df + 0.5)) * p.tf
       / (p.tf + 1.2 * (0.25 + 0.75 * dl.dl / fs.avgdl)) AS score
FROM postings p
JOIN term_stats ts ON ts.field = p.field AND ts.term = p.term
JOIN field_stats fs ON fs.field = p.field
JOIN doc_lengths dl ON dl.field = p.field AND dl.id = p.id
WHERE p.field = '{field}' AND p.term IN ({terms})
"""

MATCH_ANY_SQL = "SELECT id, sum(score) AS score FROM ({term_scores}) GROUP BY id"

# Phrase search over the ``fields``, ``term_stats`` and ``field_stats`` views, for a
# phrase of at least one word; {field} and {words} (a quoted list, repeats kept) are
# filled in by the caller.
PHRASE_SQL = r"""
WITH q AS (SELECT [{words}] AS qw),
w AS (SELECT id, regexp_extract_all(lower(value), '[\p{{L}}\p{{N}}][\p{{L}}\p{{M}}\p{{N}}_]*') AS ws
      FROM fields WHERE field = '{field}'),
starts AS (
    SELECT id, count(*) AS pf FROM w, q, generate_series(1, len(ws) - len(qw) + 1) AS g(i)
    WHERE ws[i:i + len(qw) - 1] = qw GROUP BY id
),
idf AS (
    SELECT sum(ln(1 + (fs.n_docs - ts.df + 0.5) / (ts.df + 0.5))) AS s
    FROM (SELECT unnest(qw) AS term FROM q) t
    JOIN term_stats ts ON ts.field = '{field}' AND ts.term = t.term
    JOIN field_stats fs ON fs.field = '{field}'
)
SELECT starts.id, idf.s * pf / (pf + 1.2 * (0.25 + 0.75 * dl.dl / fs.avgdl)) AS score
FROM starts, idf, field_stats fs, doc_lengths dl
WHERE fs.field = '{field}' AND dl.field = '{field}' AND dl.id = starts.id
"""

# The best {k} of a hits query {hits} with the stored fields, as search_books returns them.
SEARCH_BOOKS_SQL = """
WITH top AS (
    SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS INTEGER) AS rank, id, round(score, 6) AS score
    FROM ({hits}) QUALIFY rank <= {k}
),
stored AS (
    SELECT f.id,
           list_sort(list(value) FILTER (WHERE field = 'type.object.name')) AS names,
           list_sort(list(value) FILTER (WHERE field = 'common.topic.description')) AS descriptions,
           list_sort(list(value) FILTER (WHERE field = 'book.written_work.author')) AS authors,
           list_sort(list(value) FILTER (WHERE field = 'book.written_work.date_of_first_publication'))
               AS first_published,
           list_sort(list(value) FILTER (WHERE field = 'book.book.editions')) AS editions
    FROM fields f WHERE f.id IN (SELECT id FROM top) GROUP BY f.id
)
SELECT rank, top.id, score, coalesce(names, []::VARCHAR[]) AS names,
       coalesce(descriptions, []::VARCHAR[]) AS descriptions, coalesce(authors, []::VARCHAR[]) AS authors,
       coalesce(first_published, []::VARCHAR[]) AS first_published, coalesce(editions, []::VARCHAR[]) AS editions
FROM top LEFT JOIN stored ON stored.id = top.id
"""
