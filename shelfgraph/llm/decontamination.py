"""Benchmark passages in training texts, found by spaced seeds."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.staging import membership, stage
from shelfgraph.llm.text import ascii_lower, let, words

#: Token positions that a seed compares; the others between them may differ.  However a quarter of 10 to
#: 24 words in line is replaced, one of these seeds fits somewhere between the replaced words.
SEEDS = ((0, 1, 2, 4), (0, 1, 6, 8))
#: Shorter items are compared as a whole.
LEAST_SEEDED = 10
PASSAGE = 24
AGREEMENT = 0.75
#: Characters of scripts that put no spaces between words: Thai to Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[\u0E00-\u109F\u1780-\u17FF\u3000-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def _tokens(text: Column) -> Column:
    lowered = ascii_lower(text)
    apart = F.when(F.length(text) == F.octet_length(text), lowered).otherwise(F.regexp_replace(lowered, UNSPACED, " $0 "))
    return F.transform(words(apart), lambda w: F.xxhash64(w))


def _seeded(rows: DataFrame, seeds: list[tuple[int, ...]]) -> DataFrame:
    """One row per position ``at`` of ``tokens`` where a seed fits, with the hash of each seed there (null if it is too long)."""
    least = min(seed[-1] + 1 for seed in seeds)
    starts = F.when(F.size("tokens") >= least, F.sequence(F.lit(0), F.size("tokens") - least))
    at = rows.select("*", F.explode_outer(starts).alias("at")).where("at is not null")
    return at.select("*", *[F.when(F.col("at") + seed[-1] < F.size("tokens"), F.xxhash64(
        F.lit(k), *[F.get("tokens", F.col("at") + i) for i in seed])).alias(f"seed{k}") for k, seed in enumerate(seeds)])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Passages of ``docs`` that repeat ``benchmark`` texts, up to substituted words.

    Returns distinct (id, item id, start, length, n_equal): the item's first word lies at word
    ``start`` of the document (negative if cut off), and ``n_equal`` of its ``length`` words are
    the same there.  A passage counts if 24 words in line (or the whole item, if shorter) agree
    in at least three of four; items under ten words must be there word for word.  Words are split
    at ASCII white space, A-Z in lower case; in scripts without spaces each character is a word.
    Texts without words match nothing; repeated rows give one result; rows without an id are
    not reported.

    Seed hashes of both sides are joined; a bitmap of fixed size lets only positions
    through that may have a partner, so texts themselves are never shuffled.
    """
    items = stage(benchmark.select(F.col(item_col).alias("item"), _tokens(F.col(item_text_col)).alias("tokens"))
                  .where(F.size("tokens") > 0).distinct(), "items")
    size = F.size("tokens")
    short = sorted(r[0] for r in items.where(size < LEAST_SEEDED).select(size).distinct().collect())
    shapes = [*SEEDS, *(tuple(range(n)) for n in short)]
    hashes = [F.col(f"seed{k}") for k in range(len(shapes))]
    fitting = [F.when(size >= LEAST_SEEDED, h) for h in hashes[: len(SEEDS)]] + [
        F.when(size == n, h) for n, h in zip(short, hashes[len(SEEDS) :], strict=True)]
    seeds = _seeded(items, shapes).select("item", F.col("at").alias("item_at"), F.explode(F.array(*fitting)).alias("seed"))
    seeds = stage(seeds.where("seed is not null"), "seeds")
    listed = membership(seeds.select("seed"))
    texts = docs.select(F.col(id_col).alias("doc"), _tokens(F.col(text_col)).alias("tokens")).where("doc is not null")
    maybe = _seeded(texts, shapes).where(reduce(or_, map(listed, hashes)))
    hits = maybe.select("doc", "at", F.explode(F.array(*hashes)).alias("seed")).join(seeds, "seed")
    hits = stage(hits.select("doc", "item", (F.col("at") - F.col("item_at")).alias("start")).distinct(), "hits")

    hit_docs = membership(hits.select(F.xxhash64("doc").alias("h")))
    again = docs.where(hit_docs(F.xxhash64(F.col(id_col)))).select(F.col(id_col).alias("doc"), _tokens(F.col(text_col)).alias("own"))
    pairs = hits.join(again, "doc").join(items, "item")
    equal = F.transform("tokens", lambda t, i: F.when(F.col("start") + i >= 0, F.coalesce(
        F.get("own", F.col("start") + i) == t, F.lit(False))).otherwise(False))
    width = F.least(F.size("tokens"), F.lit(PASSAGE))

    def agrees(e: Column) -> Column:
        part = lambda k: F.size(F.filter(F.slice(e, k, width), lambda x: x))
        return F.struct(F.size(F.filter(e, lambda x: x)).alias("n_equal"),
                        F.exists(F.sequence(F.lit(1), F.size(e) - width + 1), lambda k: part(k) >= AGREEMENT * width).alias("found"))

    found = pairs.select("doc", "item", "start", F.size("tokens").alias("length"), let(equal, agrees).alias("e")).where("e.found")
    return found.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "start", "length", "e.n_equal").distinct()
