"""Drawing documents that together resemble a target collection.

Word runs are counted by the CRC-32 of their text.  Each document is scanned once, and the
running CRCs at the ends of its words are kept.  The CRC of any run of words follows from two
of these: shifted over the run's length, the one before it cancels out of the one behind it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph.llm.staging import stage

ORDER = 2
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
BLOCK = 1 << 20

#: ASCII letters in lower case, every other ASCII character but digits as a space.
NORMAL = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
               for b in range(256))
_ONES = np.uint32(0xFFFFFFFF)


def _shift_tables() -> np.ndarray:
    """What appending 2**k zero bytes makes of a CRC, for k up to 31 and each value of each of its four bytes."""
    step = np.array([crc32(bytes([b]), 0xFFFFFFFF) for b in range(256)], dtype=np.uint32) ^ _ONES
    values = np.arange(256, dtype=np.uint32) << np.uint32([[0], [8], [16], [24]])
    tables = [step[values & np.uint32(255)] ^ (values >> np.uint32(8))]
    while len(tables) < 32:
        tables.append(_through(tables[-1], tables[-1]))
    return np.stack(tables)


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    parts = [table[i][(crc >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


_SHIFTS = _shift_tables()


def shifted(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRCs moved on over ``length`` more bytes: ``crc32(a + b) == shifted(crc32(a), len(b)) ^ crc32(b)``."""
    for k in range(int(length.max(initial=0)).bit_length()):
        crc = np.where(length >> k & 1, _through(_SHIFTS[k], crc), crc)
    return crc


def run_hashes(text: str | None, order: int = ORDER) -> Iterator[tuple[int, np.ndarray]]:
    """(new words, CRC-32 of every run of 1 to ``order`` words that ends in them), a block of the text at a time."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(NORMAL)
    carried: list[bytes] = []
    at = 0
    while at < len(data):
        end = data.find(b" ", at + BLOCK)
        end = len(data) if end < 0 else end
        words = carried + data[at:end].split()
        at = end
        if len(words) == len(carried):
            continue
        # Each word is read with the one separator before it.
        behind = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate([[0], ends[:-1]]) + 1
        before = shifted(behind[:-1], np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
        found = []
        for n in range(1, order + 1):
            first = np.arange(max(0, len(carried) - n + 1), len(words) - n + 1)
            found.append(behind[first + n] ^ shifted(before[first], ends[first + n - 1] - starts[first]))
        yield len(words) - len(carried), np.concatenate(found)
        carried = words[max(0, len(words) - order + 1) :]


def run_counts(texts: DataFrame, order: int = ORDER, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all ``texts`` (one column) fall into each bucket of their CRC-32."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, hashes in run_hashes(text.as_py(), order):
                    total += np.bincount(hashes % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def _weights(rows: DataFrame, gains: np.ndarray, order: int) -> DataFrame:
    """(id, n_words, n_features, weight) of (id, text): the floored mean gain of each text's word runs."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((3, batch.num_rows), np.int64)
            for i, text in enumerate(batch.column(1)):
                for words, hashes in run_hashes(text.as_py(), order):
                    found[:, i] += words, len(hashes), gains[hashes % np.uint32(len(gains))].sum()
            mean = found[2] // np.maximum(found[1], 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (found[0], found[1], mean))],
                                             ["id", "n_words", "n_features", "weight"])

    return rows.mapInArrow(weigh, f"id {dict(rows.dtypes)['id']}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, order: int = ORDER, buckets: int = BUCKETS,
             least_words: int = LEAST_WORDS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` % of the documents of at least ``least_words`` words, likelier the more they resemble ``target``.

    Returns one row per row of ``docs``: the id, n_features (word runs, repeats counted), weight
    (1000 times the mean log ratio of their buckets' shares in ``target`` and ``docs``), score (the weight plus
    Gumbel noise that the id and ``seed`` determine, so that the highest scores are a weighted draw without
    replacement) and rank (1 for the highest score; null if not drawn).  Ties go to the smaller id.

    Null and empty texts have no word runs and weight 0.  Rows without an id have no score and are never drawn;
    rows that repeat an id are drawn one by one.  Other columns are ignored.  Without target texts
    all buckets count as equally likely there.  What the driver and each task hold has ``buckets`` entries.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    own, wanted = run_counts(rows.select("text"), order, buckets), run_counts(target.select(text_col), order, buckets)
    ratio = (wanted + 1.0) * (own.sum() + buckets) / ((own + 1.0) * (wanted.sum() + buckets))
    gains = np.floor(1000 * np.log(ratio)).astype(np.int64)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = stage(_weights(rows, gains, order).withColumn("score", score).withColumn("row", F.monotonically_increasing_id()), "scored")

    drawable = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    wanted_rows = scored.where(drawable).count() * percent // 100
    # Sorted over all tasks; a row's rank is its place in its part and the sizes of the parts before.
    order_by = [F.desc("score"), F.asc("id"), F.asc("row")]
    parts = stage(scored.where(drawable).repartitionByRange(*order_by).sortWithinPartitions(*order_by)
                  .withColumn("place", F.monotonically_increasing_id()), "ranked")
    part, place = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = parts.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    ranked = parts.withColumn("part", part).join(F.broadcast(before), "part").withColumn("rank", F.col("before") + place + 1)
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return (ranked.select(*columns, F.when(F.col("rank") <= wanted_rows, F.col("rank")).alias("rank"))
            .unionByName(scored.where(~drawable).select(*columns, F.lit(None).cast("long").alias("rank"))))
