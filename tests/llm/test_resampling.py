"""Resampling against a plain Python version of the same draw."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from shelfgraph.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def runs(text, order=2):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    return len(words), [" ".join(words[i : i + n]).encode() for n in range(1, order + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("order", [1, 2, 4])
@pytest.mark.parametrize("block", [3, 1 << 20])
def test_hashes_of_runs(monkeypatch, order, block):
    monkeypatch.setattr(resampling, "BLOCK", block)
    for text in [None, "", " .,", "One", "one two", "Ünï cödé\tÄB_C d9 §x", "a " * 40, "long" * 900 + " tail and more of it"]:
        found = list(resampling.run_hashes(text, order))
        words, expected = runs(text, order)
        assert sum(n for n, _ in found) == words
        assert Counter(int(h) for _, hashes in found for h in hashes) == Counter(map(crc32, expected))


def brute_force(docs, target, percent, buckets, least_words):
    own, wanted = (Counter(crc32(r) % buckets for t in texts for r in runs(t)[1]) for texts in ([t for _, t in docs], target))
    s, t = sum(own.values()), sum(wanted.values())
    rows = []
    for key, text in docs:
        words, found = runs(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((own[b] + 1) * (t + buckets))))
                 for b in (crc32(r) % buckets for r in found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        rows.append([key, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    drawable = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(drawable[: len(drawable) * percent // 100])}
    return sorted((key, n, weight, score, rank.get(key)) for key, _, n, weight, score in rows)


def test_equals_plain_version(spark):
    rng = np.random.default_rng(3)
    vocabulary = np.array([f"w{i}" for i in range(300)])
    docs = [(i, " ".join(rng.choice(vocabulary[: 60 + i % 240], size=int(rng.integers(0, 60))))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, docs[7][1])]
    target = [" ".join(rng.choice(vocabulary[:70], size=50)) for _ in range(20)] + [None]
    found = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame([(t,) for t in target], "text string"), buckets=500)
    assert sorted(map(tuple, found.collect())) == brute_force(docs, target, 25, 500, 20)


def test_odd_rows(spark, odd_docs):
    found = resampling.resample(odd_docs, odd_docs, percent=50, least_words=1).collect()
    assert len(found) == odd_docs.count()
    # Five rows have both words and an id, or six with the one that is there twice.
    drawn = [r for r in found if r["rank"]]
    assert sorted(r["rank"] for r in drawn) == list(range(1, len(drawn) + 1))
    assert all(r.score is None and r["rank"] is None for r in found if r.doc_id is None)
    assert all(r.weight == 0 for r in found if not r.n_features)
    assert resampling.resample(odd_docs.limit(0), odd_docs).count() == 0
    assert resampling.resample(odd_docs, odd_docs.limit(0)).count() == odd_docs.count()


def test_draw_resembles_the_target(spark):
    docs = [(i, " ".join(["recipe flour oven"] * 9 if i % 4 == 0 else ["engine wheel road"] * 9)) for i in range(400)]
    found = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string"),
                                spark.createDataFrame([("flour for the oven",)] * 200, "text string"))
    drawn = [r.doc_id for r in found.collect() if r["rank"]]
    assert len(drawn) == 100 and sum(i % 4 == 0 for i in drawn) > 60
