"""Near-duplicate documents by min-max hashing over five-word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph.llm.linking import link_groups
from shelfgraph.llm.staging import membership, settled, stage
from shelfgraph.llm.text import ascii_lower, words

SHINGLE_WORDS = 5
SIMILARITY = 85  # per cent
PERMUTATIONS = 18
BAND_ROWS = 3
BLOCK = 1 << 16

_ODD = np.random.default_rng(11).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD[60]
    x = (x ^ (x >> np.uint64(29))) * _ODD[61]
    return x ^ (x >> np.uint64(32))


def shingle_set(word_hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes; a text shorter than a shingle is one shingle."""
    n = len(word_hashes)
    width = min(n, SHINGLE_WORDS)
    if not n:
        return word_hashes
    total = np.full(n - width + 1, width, dtype=np.uint64)
    for j in range(width):
        total += word_hashes[j : n - width + 1 + j] * _ODD[j]
    return np.unique(_mix(total))


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash per band of the signature.

    Each permutation is evaluated once and gives two signature values, the smallest and
    the largest hash, so half the evaluations give a signature of the usual length.
    """
    odd = _ODD[8 : 8 + PERMUTATIONS]
    low, high = np.full(PERMUTATIONS, 2**64 - 1, np.uint64), np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(shingles), BLOCK):
        hashes = shingles[at : at + BLOCK, None] * odd
        np.minimum(low, hashes.min(axis=0), out=low)
        np.maximum(high, hashes.max(axis=0), out=high)
    bands = np.concatenate([low, high]).reshape(-1, BAND_ROWS)
    total = np.arange(1, len(bands) + 1, dtype=np.uint64) * _ODD[40]
    for j in range(BAND_ROWS):
        total = _mix(total + bands[:, j] * _ODD[41 + j])
    return total.view(np.int64)


def _shingled(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], pa.Array]]:
    """Some rows of the batch at a time with their shingle sets and a digest of each set; word hashes are the last column."""
    with np.errstate(over="ignore"):
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            lists = part.column(part.num_columns - 1)
            ends = lists.offsets.to_numpy()
            values = lists.values.to_numpy(zero_copy_only=False).view(np.uint64)
            sets = [shingle_set(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield part, sets, pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary())


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, sets, same in _shingled(batch):
            yield pa.RecordBatch.from_arrays([
                part.column(0), part.column(1), pa.array([len(s) for s in sets], pa.int64()), same,
                pa.array([band_hashes(s) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ], ["id", "source", "size", "same", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, sets, same in _shingled(batch):
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)
            yield pa.RecordBatch.from_arrays([same, pa.ListArray.from_arrays(offsets, pa.array(flat))], ["id", "items"])


def _labels(hashed: DataFrame, signed: DataFrame) -> DataFrame:
    """``(id, label)`` of the shingle sets that are linked with a smaller one."""
    members = signed.select(F.explode("bands").alias("bucket"), F.col("same").alias("id")).distinct()
    shared = stage(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket"), "shared")
    members = stage(members.where(membership(shared)(F.col("bucket"))).join(shared, "bucket", "left_semi"), "members")
    # Sets are made again for those texts alone that may be linked, one text for each set.
    wanted = members.select(F.col("id").alias("same")).distinct()
    texts = signed.join(wanted, "same", "left_semi").groupBy("same").agg(F.min("source").alias("source")).select("source")
    texts = stage(texts, "texts")
    sets = hashed.where(membership(texts)(F.col("source"))).select("words").mapInArrow(_sets, "id binary, items array<long>")
    sets = sets.groupBy("id").agg(F.first("items").alias("items"))
    return link_groups(members, stage(sets, "sets"), SIMILARITY)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose five-word shingle sets overlap by 85 % or more.

    Returns one row per row of ``docs``: the id, n_shingles (size of the set),
    component_id (smallest id that links lead to, its own included) and kept (whether the
    row is that one).  Words are separated by ASCII white space, A-Z in lower case.
    Texts without words have no shingles and no links.  Rows that repeat an id share its
    fate; a row without id never represents a group of rows that have one.  Other columns
    are ignored, and an empty table gives an empty result.

    Texts with equal sets are one node from the start.  Signature bands propose
    candidates, and each link is confirmed on the full sets.  At 85 % overlap the chance
    that no band proposes a pair is about 1 in 100,000.
    """
    hashed = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("source"),
                         F.transform(words(ascii_lower(F.col(text_col))), lambda w: F.xxhash64(w)).alias("words"))
    signed = stage(hashed.mapInArrow(
        _signatures, "id long, source long, size long, same binary, bands array<long>"), "signatures")
    labels = settled(lambda: _labels(hashed, signed), "labels")
    rows = (signed.select("id", "size", "same").join(labels.select(F.col("id").alias("same"), "label"), "same", "left")
            .withColumn("label", F.coalesce("label", "same")))
    first = stage(rows.where("size > 0").groupBy("label").agg(F.min("id").alias("component_id")), "first")
    rows = rows.join(first, "label", "left").withColumn(
        "component_id", F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")))
    return rows.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id",
                       F.coalesce(F.col("id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
