"""Near-equal lines across documents, of which one is kept."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from shelfgraph.llm.linking import Sets, link_groups
from shelfgraph.llm.staging import membership, settled, stage
from shelfgraph.llm.text import let

SIMILARITY = 80  # per cent
#: Characters in the shingles that similarity is measured with; one begins at every character of a line.
SHINGLE = 5
#: Signatures take longer shingles: unrelated lines of one language share many short ones.
SIGNATURE_SHINGLE = 12
#: Permutations, and as many bands of two neighbouring minima.
BANDS = 16
BLANKS = " \t\x0b\f\r"
#: Lines whose characters are in memory at a time, and bands that one task sorts, about.
LINES = 1000
SORTED = 1 << 20

_MASKS = np.array([random.Random(17 + i).getrandbits(32) for i in range(BANDS)], np.uint32)
#: Stands behind each line, so that no shingle reaches into the next; no text has it.
_END = "\ud800"


def _shingle_hashes(lines: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the shingles that begin at each character of all lines, and where those of each line begin and end.

    A line shorter than a shingle is one itself.
    """
    texts = [line.decode("utf-8", "replace") for line in lines.cast(pa.binary()).to_pylist()]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    end = _END * width
    code = np.frombuffer((end.join(texts) + end).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum(sizes + width) - sizes - width
    hashes = np.zeros(len(code) - width + 1, np.uint32)
    for i in range(width):
        hashes *= np.uint32(0x9E3779B1)
        hashes += code[i:len(hashes) + i]
    for shift, odd in ((15, 0x85EBCA6B), (13, 0xC2B2AE35)):
        hashes ^= hashes >> np.uint32(shift)
        hashes *= np.uint32(odd)
    return hashes ^ (hashes >> np.uint32(16)), starts, starts + np.maximum(sizes - width + 1, 1)


def shingle_sets(lines: pa.Array) -> Sets:
    """Hashes of the distinct shingles of each line.

    Four bytes each: of 10,000 pairs of lines, about one is measured off by a shingle.
    """
    hashes, starts, ends = _shingle_hashes(lines, SHINGLE)
    sizes = ends - starts
    at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    every = np.repeat(np.arange(len(sizes), dtype=np.uint64) << np.uint64(32), sizes) | hashes[at]
    every.sort()
    every = every[np.diff(every, prepend=~every[:1]) != 0]
    return every.astype(np.uint32), np.searchsorted(every, np.arange(1, len(sizes) + 1, dtype=np.uint64) << np.uint64(32))


def _band_hashes(lines: pa.Array) -> np.ndarray:
    """A row of hashes for each line, one for each band of its signature."""
    hashes, starts, ends = _shingle_hashes(lines, SIGNATURE_SHINGLE)
    edges = np.column_stack([starts, ends]).ravel()
    # A permutation of random hashes is the exclusive or with a constant.
    minima = np.column_stack([np.minimum.reduceat(hashes ^ mask, edges)[::2] for mask in _MASKS]).astype(np.uint64)
    bands = (minima << np.uint64(32) | np.roll(minima, -1, axis=1)) + np.arange(BANDS, dtype=np.uint64)
    for shift, odd in ((31, 0x9E3779B97F4A7C15), (29, 0xBF58476D1CE4E5B9)):
        bands = (bands ^ (bands >> np.uint64(shift))) * np.uint64(odd)
    return (bands ^ (bands >> np.uint64(32))).view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines' places with ``bands`` instead of the text, which comes last."""
    for batch in batches:
        for at in range(0, batch.num_rows, LINES):
            part = batch.slice(at, LINES)
            bands = _band_hashes(part.column(part.num_columns - 1))
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], bands], [*part.schema.names[:-1], "bands"])


def _shared_buckets(signed: DataFrame) -> DataFrame:
    """``bucket``: the bands that two rows of ``signed`` (h1, bands) or more have.

    Bands travel in long arrays, each task getting those of some range; of equal ones in a batch, two go.
    """
    ranges = -(-signed.count() * BANDS // SORTED) or 1

    def repeated(values: np.ndarray, most: int) -> np.ndarray:
        values, counts = np.unique(values, return_counts=True)
        return np.repeat(values, np.minimum(counts, 2)) if most == 2 else values[counts > 1]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first = np.unique(batch.column(0).to_numpy(), return_index=True)
            values = repeated(batch.column(1).flatten().to_numpy().reshape(-1, BANDS)[first].ravel(), 2)
            to = (values.view(np.uint64) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
            order = np.argsort(to, kind="stable")
            ends = np.searchsorted(to[order], np.arange(ranges + 1, dtype=np.uint64)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(ranges)), pa.ListArray.from_arrays(pa.array(ends), pa.array(values[order]))], ["range", "buckets"])

    def meet(table: pa.Table) -> pa.Table:
        return pa.table({"bucket": repeated(table["buckets"].combine_chunks().flatten().to_numpy(), 1)})

    return signed.mapInArrow(deal, "range long, buckets array<long>").groupBy("range").applyInArrow(meet, "bucket long")


def _bucket_members(signed: DataFrame) -> DataFrame:
    """``(bucket, id)`` of the lines, known by two hashes, that share a band of their signatures with another."""
    shared = stage(_shared_buckets(signed.select("h1", "bands")), "shared")
    members = signed.select(F.explode("bands").alias("bucket"), F.struct("h1", "h2").alias("id"))
    return members.where(membership(shared, 1 << 25)(F.col("bucket"))).join(shared, "bucket", "left_semi").distinct()


def _labels(lines: DataFrame, signed: DataFrame) -> DataFrame:
    """``(id, label)`` of the lines that are linked with a smaller one."""
    same = F.struct("h1", "h2")
    members = settled(lambda: _bucket_members(signed), "members")
    alone = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n = 1").select("bucket")
    members = stage(members.join(alone, "bucket", "left_anti"), "members")
    listed = membership(members.select(F.xxhash64("id").alias("h")))
    texts = lines.where(listed(F.xxhash64(same))).groupBy(same.alias("id")).agg(F.first("line").alias("items"))
    return link_groups(members, stage(texts, "lines"), SIMILARITY, shingle_sets)


def line_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group lines whose character shingles overlap by 80 % or more; one row per line that has text.

    Returns the id, line_no (from 0), first_id and first_line_no (the first line of the group by
    these two), and kept (whether the row is that line).  Lines are split at line feeds and
    compared without white space at their ends.  Blank lines and null texts give no rows.
    Rows that repeat an id repeat its lines, and share their verdict.

    Equal lines are one node, known by two hashes.  The minima of the shingle hashes under 16 permutations
    propose candidates in bands of two; links are confirmed on the full shingle sets.  No text is
    shuffled but that of candidates.  Where two lines overlap by just 80 %, the chance that no band proposes
    them is about 1 to 2 in 100; at 90 % it is below 1 in 1,000.
    """
    lines = (docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
             .withColumn("line", F.btrim("line", F.lit(BLANKS))).where("line <> ''")
             .withColumn("h1", F.xxhash64("line")).withColumn("h2", F.xxhash64(F.lit(1), "line")))
    places = lines.select("id", "line_no", "h1", "h2", "line")
    kinds = StructType(places.schema.fields[:-1]).add("bands", ArrayType(LongType()))
    signed = stage(places.mapInArrow(_signed, kinds), "places")
    places = signed.select("id", "line_no", F.struct("h1", "h2").alias("same"))

    labels = settled(lambda: _labels(lines, signed), "labels")
    labelled = (places.join(labels.withColumnRenamed("id", "same"), "same", "left")
                .select("id", "line_no", F.coalesce("label", "same").alias("label")))
    first = stage(labelled.groupBy("label").agg(F.min(F.struct("id", "line_no")).alias("first")), "first")
    return labelled.join(first, "label").select(
        F.col("id").alias(id_col), "line_no", F.col("first.id").alias("first_id"), F.col("first.line_no").alias("first_line_no"),
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("line_no") == F.col("first.line_no"))).alias("kept"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that :func:`line_groups` does not keep.

    Documents left without any text go, and so do those that had none; rows without an id
    stay as they are.  Columns and their order stay.
    """
    def gone() -> DataFrame:
        groups = line_groups(docs, id_col, text_col).where(~F.col("kept"))
        return groups.groupBy(F.col(id_col).alias("id")).agg(F.array_sort(F.collect_set("line_no")).alias("gone"))

    dropped = settled(gone, "dropped")
    # One struct holds all columns, whatever their names.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"))
    maybe = F.col("id").isNotNull() & membership(dropped.select(F.xxhash64("id").alias("h")))(F.xxhash64("id"))
    rows = rows.where(maybe).join(dropped, "id", "left").unionByName(rows.where(~maybe), allowMissingColumns=True)

    def rest(lines: Column) -> Column:
        """The lines between each two that go."""
        edges = F.concat(F.array(F.lit(-1)), "gone", F.array(F.size(lines)))
        return let(edges, lambda at: F.flatten(F.transform(F.sequence(F.lit(1), F.size(at) - 1), lambda i: F.slice(
            lines, F.get(at, i - 1) + 2, F.get(at, i) - F.get(at, i - 1) - 1))))

    text = F.col(f"row.{text_col}")
    left = F.when(F.col("gone").isNull(), text).otherwise(F.array_join(let(F.split(text, "\n"), rest), "\n"))
    rows = rows.withColumn("left", left).where(F.length(F.btrim("left", F.lit(BLANKS + "\n"))) > 0)
    return rows.select(*[F.col("left").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
