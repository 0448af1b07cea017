"""Packing tokenized documents into fixed-length training sequences.

Only lengths matter for packing, and there are no more than ``capacity`` of them.  Spark
counts the pieces of each length, the plan is made on those counts, and every piece
then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgraph.llm.staging import stage

CAPACITY = 2048


#: How byte-level BPE vocabularies cut a text before merging.
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def merge_ranks(vocabulary: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file, whose ids follow the order of its merges.

    Such files write each byte as a printable character: printable Latin-1 characters
    stand for themselves, the other bytes in order for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    as_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    with open(vocabulary, encoding="utf-8") as file:
        content = json.load(file)
    added = {t["content"] for t in content["added_tokens"]}
    return {bytes(as_byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in added}


def _encoder(vocabulary: str):
    """A function from a text to its token ids as little-endian 32-bit numbers.

    The merges run in tiktoken, several times as fast as the tokenizers library and with the
    same ids.  Texts that spell out a special token need the latter's reading of it.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    fast = tiktoken.Encoding("vocabulary", pat_str=CUTS, mergeable_ranks=merge_ranks(vocabulary), special_tokens={})

    def encode(text: str) -> bytes:
        if any(s in text for s in special):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return fast.encode_to_numpy(text).astype("<u4").tobytes()

    return encode


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with id 0, and cut those longer than ``capacity``.

    Returns ``id_col``, piece (from 0), start (ids of the document before it), length,
    ids_crc32 (of the ids as unsigned little-endian 32-bit numbers) and, on request, the
    ids.  A null text counts as empty: one piece with id 0.  When a document is cut, the
    first piece takes what is left over, so all others are full.
    """
    fields = "id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                part = batch.slice(at, 256)
                for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encode(text or "") + b"\0\0\0\0"
                    total = len(ids) // 4
                    end, start, piece = (total - 1) % capacity + 1, 0, 0
                    while start < total:
                        own = ids[4 * start : 4 * end]
                        rows.append((key, piece, start, end - start, zlib.crc32(own), np.frombuffer(own, "<i4"))[: 5 + with_ids])
                        start, end, piece = end, end + capacity, piece + 1
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                names = ["id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=False)],
                    names[: 5 + with_ids])

    pieces = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(tokenize, fields)
    return pieces.withColumnRenamed("id", id_col)


Plan = list[tuple[tuple[int, ...], int]]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """The shortest of the plans that fill gaps exactly with up to one, two or three lengths, or with none.

    Exact complements leave no waste but use up short pieces that later gaps may need, so
    which depth is best depends on the lengths.
    """
    return min((fill_sequences(counts, capacity, depth) for depth in (3, 2, 1, 0)), key=lambda plan: sum(n for _, n in plan))


def fill_sequences(counts: dict[int, int], capacity: int, depth: int) -> Plan:
    """How to fill sequences from ``counts`` pieces of each length: (lengths, how many such sequences).

    Gaps that longer pieces leave are filled exactly, first by one available length, then
    by the sums of two and of three (up to ``depth``), as often as the counts allow.  What has no exact
    complement goes, longest first, into the fullest open sequence that still has room.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: Plan = []

    def pair(total: int, most: int) -> tuple[int, ...] | None:
        """The two available lengths with this sum, the larger as large as possible."""
        high = np.arange(min(most, total - 1), (total - 1) // 2, -1)
        found = high[(left[high] > 0) & (left[total - high] > (high * 2 == total))] if len(high) else high
        return (int(found[0]), total - int(found[0])) if len(found) else None

    def one(gap: int) -> tuple[int, ...] | None:
        return (gap,) if left[gap] > 0 else None

    def two(gap: int) -> tuple[int, ...] | None:
        return pair(gap, gap)

    def three(gap: int) -> tuple[int, ...] | None:
        for first in np.nonzero(left[:gap])[0][::-1].tolist():
            left[first] -= 1
            rest = pair(gap - first, first)
            left[first] += 1
            if rest:
                return (first, *rest)
        return None

    plan.append(((capacity,), int(left[capacity])))
    left[capacity] = 0
    for complement in (one, two, three)[:depth]:
        for length in range(capacity - 1, 0, -1):
            while left[length] > 0:
                left[length] -= 1
                filling = complement(capacity - length)
                left[length] += 1
                if filling is None:
                    break
                lengths = (length, *filling)
                times = min(int(left[x]) // lengths.count(x) for x in lengths)
                for x in lengths:
                    left[x] -= times
                plan.append((lengths, times))

    open_groups: dict[int, list[list]] = defaultdict(list)  # room left: [lengths, sequences]
    for length in range(capacity, 0, -1):
        while left[length] > 0:
            room = min((r for r, groups in open_groups.items() if r >= length and groups), default=None)
            if room is None:
                each = min(capacity // length, int(left[length]))
                times = int(left[length]) // each
                left[length] -= each * times
                open_groups[capacity - each * length].append([(length,) * each, times])
                continue
            lengths, n = open_groups[room].pop()
            times = min(n, int(left[length]))
            if n > times:
                open_groups[room].append([lengths, n - times])
            left[length] -= times
            open_groups[room - length].append([(*lengths, length), times])
    return [p for p in plan if p[1]] + [(tuple(lengths), n) for groups in open_groups.values() for lengths, n in groups]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, a stored table with a column ``length`` of 1 to ``capacity``.

    Sequences are filled without gaps from offset 0.  Pieces of equal length are
    interchangeable; they are numbered in salted groups, so a length that a third of all
    pieces share is spread over many tasks.  An empty table gives an empty result.
    """
    salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*[c for c, t in pieces.dtypes if t in ("bigint", "int")]), F.lit(salts)))
    groups = salted.groupBy("length", "_salt").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1))
    groups = groups.select("length", "_salt", F.coalesce(before, F.lit(0)).alias("_before"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    slots, first, taken = [], 0, defaultdict(int)
    for lengths, n in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length << 44 | taken[length], first, offset))
            taken[length] += n
            offset += length
        first += n
    slots.sort()
    key, sequence, offsets = np.array(slots or [(0, 0, 0)], dtype=np.int64).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("_place").to_numpy()
            at = np.searchsorted(key, own, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[at] + own - key[at]), pa.array(offsets[at])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    rank = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(F.lit(0))) - 1
    ranked = salted.withColumn("_rank", rank).join(groups, ["length", "_salt"])
    ranked = ranked.select(*pieces.columns, (F.shiftleft(F.col("length"), 44) + F.col("_before") + F.col("_rank")).alias("_place"))
    fields = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, fields)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` and place every piece: :func:`token_pieces`, then :func:`pack`."""
    return pack(stage(token_pieces(docs, vocabulary, capacity, with_ids), "pieces"), capacity)
