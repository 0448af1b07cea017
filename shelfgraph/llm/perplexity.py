"""Text quality as perplexity under a character model of trusted text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.staging import membership, stage

#: Symbols are UTF-16 code units, so that a sequence of four fills one BIGINT.
ORDER, SYMBOL_BITS = 4, 16
HELD_OUT = 5
#: A sequence is frequent if it makes up more than this part of all text; there can't be more than 2**21.
FREQUENT = 1 / 2**21
BLOCK = 1 << 20


def _grams(text: str | None) -> Iterator[np.ndarray]:
    """The sequences of ``ORDER`` symbols of a text, a block at a time."""
    units = np.frombuffer((text or "").encode("utf-16-le"), dtype="<u2")
    for at in range(0, len(units) - ORDER + 1, BLOCK):
        part = units[at : at + BLOCK + ORDER - 1].astype(np.int64)
        grams = part[: len(part) - ORDER + 1]
        for i in range(1, ORDER):
            grams = grams << SYMBOL_BITS | part[i : len(part) - ORDER + 1 + i]
        yield grams


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of the sequences of (text, trains): in all texts and in those that train."""
    def counted(trains: bool) -> pa.RecordBatch:
        gram, n = np.unique(np.concatenate(waiting[trains]), return_counts=True)
        waiting[trains].clear()
        return pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n), pa.array(n * trains)], ["gram", "n", "seen"])

    waiting: dict[bool, list[np.ndarray]] = {True: [], False: []}
    for batch in batches:
        for text, trains in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for grams in _grams(text):
                waiting[trains].append(grams)
                if sum(map(len, waiting[trains])) > 4 * BLOCK or len(waiting[trains]) > 2000:
                    yield counted(trains)
    yield from (counted(trains) for trains in waiting if waiting[trains])


def _discounts(seen: DataFrame) -> Column:
    """What modified Kneser-Ney smoothing takes off a count ``seen``, estimated from how many counts are 1 to 4."""
    n1, n2, n3, n4 = (max(n or 0, 1) for n in seen.agg(*[F.count_if(F.col("seen") == k) for k in (1, 2, 3, 4)]).first())
    y = n1 / (n1 + 2 * n2)
    one, two, more = (float(np.clip(k - (k + 1) * y * b / a, 0.05, k - 0.05)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    return F.when(F.col("seen") == 0, 0.0).when(F.col("seen") == 1, one).when(F.col("seen") == 2, two).otherwise(more)


def probabilities(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, p): how likely each sequence's last symbol is after the others, interpolated over all orders.

    ``counts`` has each ``gram`` once, with how often it was ``seen`` in training (0 or more).  Shorter
    sequences count after how many different symbols they were seen.  Counts and contexts are tables
    joined on their keys; a key has 2**16 rows at most, one for each symbol.
    """
    if order == 0:
        return counts.select("gram", F.lit(2.0**-SYMBOL_BITS).alias("p"))
    suffix = F.col("gram").bitwiseAND(F.lit((1 << SYMBOL_BITS * (order - 1)) - 1))
    shorter = counts.groupBy(suffix.alias("gram")).agg(F.count_if(F.col("seen") > 0).alias("seen"))
    lower = stage(probabilities(stage(shorter, "shorter"), order - 1), "lower")
    rows = counts.select("gram", "seen", _discounts(counts).alias("freed"), suffix.alias("suffix"),
                         F.shiftrightunsigned("gram", SYMBOL_BITS).alias("context"))
    contexts = rows.groupBy("context").agg(F.sum("seen").alias("total"), F.sum("freed").alias("share"))
    joined = rows.join(stage(contexts, "contexts"), "context").join(lower.withColumnRenamed("gram", "suffix"), "suffix")
    own = (F.col("seen") - F.col("freed") + F.col("share") * F.col("p")) / F.col("total")
    return joined.select("gram", F.when(F.col("total") > 0, own).otherwise(F.col("p")).alias("p"))


def _surprise(rows: DataFrame, frequent: pa.Table) -> DataFrame:
    """Adds to each (id, lang, text), in place of the text, the surprise of its frequent sequences and lists the others."""
    known, cost = frequent["gram"].to_numpy(), frequent["cost"].to_numpy()
    order = np.argsort(known)
    known, cost = known[order], cost[order]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                n, total, others = [], [], []
                for text in part.column("text").to_pylist():
                    size, surprise, rest = 0, 0.0, []
                    for grams in _grams(text):
                        size += len(grams)
                        grams, times = np.unique(grams, return_counts=True)
                        at = np.searchsorted(known, grams).clip(max=len(known) - 1)
                        found = known[at] == grams
                        surprise += float(cost[at[found]] @ times[found])
                        rest.append(np.repeat(grams[~found], times[~found]))
                    n.append(size)
                    total.append(surprise)
                    others.append(np.concatenate(rest) if rest else np.empty(0, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("lang"), pa.array(n, pa.int64()), pa.array(total, pa.float64()),
                     pa.array(others, pa.list_(pa.int64()))], ["id", "lang", "n", "surprise", "others"])

    return rows.mapInArrow(score, f"id {dict(rows.dtypes)['id']}, lang string, n long, surprise double, others array<long>")


def perplexity_verdicts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        lang_col: str = "lang") -> DataFrame:
    """Each row's perplexity under a model of the documents listed in ``trusted``, and a verdict.

    Returns the id, the language, perplexity, and kept: whether the perplexity is usual for trusted
    documents of the language (for all of them, where the language is null or has none).  Usual is
    what lies, on a logarithmic scale, at most twice as far from the median as the 1 % and 99 %
    quantiles.  A fifth of the trusted documents does not train the model, so the quantiles also
    tell how it takes to texts that it has not seen.  Texts under four symbols have a null
    perplexity and are not kept.  Without trusted documents all others are kept.

    The model is a table with a row for each sequence of four symbols in any document.  Tasks get the
    frequent ones, whose number is bounded; documents are joined with the table for all others.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    ids = trusted.select(F.col(id_col).alias("id")).dropna().distinct()
    learnt = stage(ids.where(F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) != 0), "learnt")
    listed = membership(learnt.select(F.xxhash64("id").alias("h")))
    maybe = F.coalesce(listed(F.xxhash64("id")), F.lit(False)) & F.col("id").isNotNull()
    flagged = rows.where(maybe).join(learnt.withColumn("trains", F.lit(True)), "id", "left").select(
        "text", F.coalesce("trains", F.lit(False)).alias("trains"))
    texts = rows.where(~maybe).select("text", F.lit(False).alias("trains")).unionByName(flagged)
    counts = stage(texts.mapInArrow(_count, "gram long, n long, seen long")
                   .groupBy("gram").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")), "counts")
    costs = stage(counts.select("gram", "n").join(probabilities(counts), "gram").select("gram", "n", (-F.log("p")).alias("cost")), "costs")
    size = costs.agg(F.sum("n")).first()[0] or 0
    frequent = costs.where(F.col("n") > size * FREQUENT).select("gram", "cost").toArrow()

    scored = stage(_surprise(rows, frequent).withColumn("row", F.monotonically_increasing_id()), "surprise")
    others = (scored.select("row", F.explode("others").alias("gram")).groupBy("row", "gram").agg(F.count("*").alias("times"))
              .join(costs, "gram").groupBy("row").agg(F.sum(F.col("cost") * F.col("times")).alias("more")))
    mean = (F.col("surprise") + F.coalesce("more", F.lit(0.0))) / F.nullif("n", F.lit(0))
    scored = stage(scored.drop("others").join(others, "row", "left").select("id", "lang", mean.alias("mean")), "perplexity")

    known = scored.join(ids, "id", "left_semi")
    quantiles = F.percentile_approx("mean", [0.01, 0.5, 0.99], 10_000).alias("q")
    limits = lambda q: F.array(2 * q[0] - q[1], 2 * q[2] - q[1])
    by_lang = known.where("lang is not null").groupBy("lang").agg(quantiles).select("lang", limits(F.col("q")).alias("usual"))
    overall = known.agg(quantiles).select(limits(F.col("q")).alias("usual")).first()["usual"]
    if overall[0] is None:
        overall = (float("-inf"), float("inf"))
    usual = F.when(F.col("usual")[0].isNotNull(), F.col("usual")).otherwise(F.array(*map(F.lit, overall)))
    return scored.join(stage(by_lang, "quantiles"), "lang", "left").select(
        F.col("id").alias(id_col), F.col("lang").alias(lang_col), F.exp("mean").alias("perplexity"),
        F.coalesce(F.col("mean").between(usual[0], usual[1]), F.lit(False)).alias("kept"))
