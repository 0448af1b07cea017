"""Toxicity from two language models, one of toxic and one of ordinary text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.staging import membership, stage

#: Labelled documents that the models learn from, at most.
LABELLED = 30_000
#: One in so many of them doesn't train the models, but tells how to turn their evidence into a score.
CALIBRATION = 5
PASSAGE = 5
RARE = 10
#: Rarer word pairs tell no more than their words.
RARE_PAIR = 5
DISCOUNT = 0.75


def _word_ids(text: Column) -> Column:
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


class Evidence:
    """log P(word | word before, toxic) - log P(word | word before, ordinary), from two Kneser-Ney models.

    Each class model discounts its own counts of word pairs and gives the freed mass to the pairs of both classes, as far
    as their words suit the class.  Counts of single words are discounted too and give theirs to a backoff that both classes share: in how many different contexts
    (preceding words) a word occurs.  Words in under ``RARE`` contexts have the backoff alone, and so have pairs that
    always follow one word, so copies of one text make nothing in it telling.
    """

    def __init__(self, words: pa.Table, pairs: pa.Table) -> None:
        """``words`` has word, toxic, n and contexts; ``pairs`` has before, word, toxic and n."""
        order = np.argsort(words["word"].to_numpy())
        self.words = words["word"].to_numpy()[order]
        toxic, total, contexts = (words[c].to_numpy()[order].astype(float) for c in ("toxic", "n", "contexts"))
        before, word = (np.searchsorted(self.words, pairs[c].to_numpy()) for c in ("before", "word"))
        pair_toxic, pair_total = pairs["toxic"].to_numpy(), pairs["n"].to_numpy()
        shared = (contexts + 1) / (contexts + 1).sum()
        ordinary, pair_ordinary = total - toxic, pair_total - pair_toxic
        pooled = pair_total / np.maximum(total, 1)[before] / (total[word] / max(total.sum(), 1))
        single, joint = [], []
        for own, own_pairs in ((toxic, pair_toxic), (ordinary, pair_ordinary)):
            kept = np.where(contexts > RARE, np.maximum(own - DISCOUNT, 0), 0)
            size = max(own.sum(), 1)
            single.append(kept / size + max(1 - kept.sum() / size, 1e-6) * shared)
            # What is taken off the pairs that begin with a word goes to those that both classes have.
            kept, begins = np.maximum(own_pairs - DISCOUNT, 0), np.maximum(own, 1)
            left = np.maximum(1 - np.bincount(before, kept, len(own)) / begins, 1e-6)
            joint.append(kept / begins[before] + left[before] * pooled * single[-1][word])
        self.single = np.append(np.log(single[0]) - np.log(single[1]), 0.0)
        key = before * len(self.words) + word
        order = np.argsort(key)
        self.pairs, self.joint = key[order], (np.log(joint[0]) - np.log(joint[1]))[order]

    def of(self, words: np.ndarray) -> np.ndarray:
        """The evidence of each word of a text, by itself and after the word before; unknown words have none."""
        if not len(self.words):
            return np.zeros((2, len(words)))
        at = np.searchsorted(self.words, words).clip(max=len(self.words) - 1)
        at = np.where(self.words[at] == words, at, len(self.words))
        found = np.stack([self.single[at]] * 2)
        if len(words) > 1 and len(self.pairs):
            key = np.where((at[1:] < len(self.words)) & (at[:-1] < len(self.words)), at[:-1] * len(self.words) + at[1:], -1)
            place = np.searchsorted(self.pairs, key).clip(max=len(self.pairs) - 1)
            found[1, 1:] = np.where(self.pairs[place] == key, self.joint[place], found[1, 1:])
        return found


def learn(labelled: DataFrame) -> Evidence:
    """Count the words and word pairs of ``labelled`` (words, label)."""
    rows = labelled.select("label", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("i")).select(
        "label", F.get("words", F.col("i")).alias("word"), F.get("words", F.col("i") - 1).alias("before"), F.get("words", F.col("i") - 2).alias("earlier"))
    pairs = stage(rows.groupBy("before", "word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("n"), (F.min("earlier") < F.max("earlier")).alias("varied")), "pairs")
    words = pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"), F.count("*").alias("contexts"))
    return Evidence(words.toArrow(), pairs.where(f"varied and n >= {RARE_PAIR} and before is not null").select("before", "word", "toxic", "n").toArrow())


def _strongest_passage(words: DataFrame, evidence: Evidence) -> DataFrame:
    """Adds ``alone`` and ``paired``: the highest mean evidence of ``PASSAGE`` words in line (of all, if fewer; 0 without words)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = np.zeros((2, batch.num_rows))
            for i, own in enumerate(batch.column("words")):
                values = evidence.of(own.values.to_numpy())
                n = values.shape[1]
                if n:
                    sums = np.cumsum(np.pad(values, ((0, 0), (1, 0))), axis=1)
                    width = min(PASSAGE, n)
                    best[:, i] = (sums[:, width:] - sums[:, :-width]).max(axis=1) / width
            rest = [n for n in batch.schema.names if n != "words"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), *map(pa.array, best)], [*rest, "alone", "paired"])

    rest = [f"{n} {t}" for n, t in words.dtypes if n != "words"]
    return words.mapInArrow(score, ", ".join([*rest, "alone double", "paired double"]))


def _logistic(bins: list, steps: int = 50) -> list[float]:
    """Weights and level of a logistic curve through (alone, paired, label, count) bins, lightly regularised."""
    *x, y, n = np.array([tuple(b) for b in bins] or [(0.0, 0.0, 0, 0)], dtype=float).T
    design = np.stack([*x, np.ones_like(y)])
    w = np.zeros(len(design))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(w @ design, -30, 30)))
        slope = design @ (n * (p - y)) + 1e-3 * w
        w = w - np.linalg.solve((design * (n * p * (1 - p))) @ design.T + 1e-3 * np.eye(len(w)), slope).clip(-5, 5)
    return [float(v) for v in w]


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A toxicity ``score`` from 0 to 1 for each row of ``docs``, learnt from ``labels`` (id, label 0 or 1).

    The score of a text is that of its most toxic passage: the two models' log-likelihoods are
    compared per word, so neither a long text nor a long passage counts for more.  How much words count by themselves and
    how much after the word before, is fitted on labelled texts that did not train the models.  At most ``LABELLED``
    labelled rows, drawn by a hash of their ids, are learnt from; every text is scored whole.  Null and blank texts
    score as ones with no evidence; rows with a null label or id do not train, repeated ones train repeatedly; without
    any labels every score is 0.5.  Other columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels = labels.select(F.col(id_col).alias("id"), F.col("label").cast("int").alias("label")).dropna()
    labels = stage(labels.orderBy(F.xxhash64("id"), "id").limit(LABELLED), "labels")
    listed = membership(labels.select(F.xxhash64("id").alias("h")))
    labelled = docs.where(listed(F.xxhash64("id"))).join(labels, "id")
    labelled = stage(labelled.select("id", "label", _word_ids(F.col("text")).alias("words")).where("size(words) > 0"), "labelled")
    calibrates = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(CALIBRATION)) == 0
    evidence = learn(labelled.where(~calibrates))
    seen = _strongest_passage(labelled.where(calibrates).select("label", "words"), evidence)
    alone, paired, level = _logistic(seen.groupBy(F.round("alone", 1), F.round("paired", 1), "label").count().collect())
    scored = _strongest_passage(docs.select("id", _word_ids(F.col("text")).alias("words")), evidence)
    x = F.col("alone") * alone + F.col("paired") * paired + level
    return scored.select(F.col("id").alias(id_col), (1 / (1 + F.exp(-x))).alias("score"))
