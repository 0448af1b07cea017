"""Similarity links inside hash buckets, and the groups that links form.

Buckets can be huge: near copies of one text may be a third of a table.  Comparing with one
leader only would lose links, so all members of a bucket are compared, but only with those that nothing
has joined to them yet: near copies leave the search as soon as one of their group has met them.
Large buckets are dealt over many tasks in blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfgraph.llm.staging import settled, stage

#: Members that one search compares, at most about; two such blocks meet where a bucket has more.
BLOCK = 1000
#: Rows that one call of a task gets, about.
CELL = 2 * BLOCK

#: Distinct items of all rows, one row after the other, and where each row ends.
Sets = tuple[np.ndarray, np.ndarray]


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, label)`` for each id of ``edges`` (a, b) that is not its component's smallest id.

    Alternates two steps until nothing changes: point the larger neighbours of an id at
    its smallest neighbour, then its smaller neighbours and itself.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = stage(pairs, "components")
    if pairs.isEmpty():
        return pairs.select(F.col("a").alias("id"), F.col("b").alias("label"))
    seen = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        pairs = stage(small.where("a <> b").distinct(), "components")
        now = tuple(pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
        if now == seen:
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("label"))
        seen = now


def hash_sets(column: pa.Array) -> Sets:
    """Lists of distinct hashes as they are."""
    return column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))


def similar_pairs(items: np.ndarray, ends: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """Links that join all sets which links join: one set and those that it brought into its group.

    Two sets are linked if they have ``percent`` of their union in common.
    """
    sizes = np.diff(ends, prepend=0)
    if len(sizes) == 2:
        both = np.sort(items)
        common = np.count_nonzero(both[1:] == both[:-1])
        return [(0, np.array([1]))] if 100 * common >= percent * (len(items) - common) else []
    _, items = np.unique(items, return_inverse=True)
    wanted = np.zeros(items.max() + 1, np.int32)
    rest, left, waiting, pairs = np.arange(len(sizes)), items, [], []
    while len(rest):
        if waiting:
            at = waiting.pop()
            own = items[ends[at] - sizes[at]:ends[at]]
            wanted[own] = 1
            common = np.add.reduceat(wanted[left], np.cumsum(sizes[rest]) - sizes[rest])
            wanted[own] = 0
            found = 100 * common >= percent * (sizes[at] + sizes[rest] - common)
            if not found.any():
                continue
            pairs.append((at, rest[found]))
        else:
            found = np.arange(len(rest)) == 0
        waiting.extend(rest[found].tolist())
        left, rest = left[np.repeat(~found, sizes[rest])], rest[~found]
    return pairs


def _links(rows: DataFrame, sets: DataFrame, percent: int, read: Callable[[pa.Array], Sets]) -> DataFrame:
    """``(a, b)``: links that join what is similar among the ids of ``rows`` (key, id) with the same key."""
    def link(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.argsort(table["key"].to_numpy(), kind="stable")))
        ids, keys = table["id"].combine_chunks(), table["key"].to_numpy()
        items, ends = read(table["items"].combine_chunks())
        firsts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for first, end in zip(firsts, [*firsts[1:], len(keys)], strict=True):
            if end - first > 1:
                start = ends[first - 1] if first else 0
                for one, others in similar_pairs(items[start:ends[end - 1]], ends[first:end] - start, percent):
                    a.append(np.full(len(others), first + one))
                    b.append(first + others)
        return pa.table({"a": ids.take(pa.array(np.concatenate(a))), "b": ids.take(pa.array(np.concatenate(b)))})

    kind = rows.schema["id"].dataType
    cells = -(-rows.count() // CELL) or 1
    dealt = rows.join(sets, "id").select(F.pmod(F.xxhash64("key"), F.lit(cells)).alias("cell"), "key", "id", "items")
    return dealt.groupBy("cell").applyInArrow(link, StructType().add("a", kind).add("b", kind))


def link_groups(members: DataFrame, sets: DataFrame, percent: int, read: Callable[[pa.Array], Sets] = hash_sets) -> DataFrame:
    """``(id, label)`` of all ids that are linked with a smaller one, label being the smallest of the group.

    ``members`` has (bucket, id), each id at most once in a bucket, and ``sets`` what ``read`` makes the distinct
    items of each of these ids from, as (id, items).  Two ids of a bucket are linked if their sets
    have ``percent`` of their union in common.
    """
    rank = F.xxhash64("id")
    # Buckets with the same leader are searched together, so that ids which share several are compared once.
    counts = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.struct(rank.alias("rank"), "id")).alias("first")).where("n > 1")
    met = stage(members.join(counts, "bucket").select(F.col("first.id").alias("leader"), "id").distinct(), "met")
    sizes = met.groupBy("leader").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK)
    # The leader is in every block.
    block = F.when(F.col("id") == F.col("leader"), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(F.pmod(rank, blocks)))
    dealt = stage(met.join(sizes, "leader").select("leader", "n", "id", F.explode(block).alias("block")), "dealt")
    links = _links(dealt.select(F.xxhash64("leader", "block").alias("key"), "id"), sets, percent, read)
    labels = settled(lambda: connected_components(links), "labels")
    large = dealt.where(F.col("n") > BLOCK).select("leader", "id").distinct()
    if large.isEmpty():
        return labels
    links = _links(stage(_block_pairs(large, labels), "pairs"), sets, percent, read)
    known = labels.select(F.col("id").alias("a"), F.col("label").alias("b"))
    return settled(lambda: connected_components(links.unionByName(known)), "labels")


def _block_pairs(large: DataFrame, labels: DataFrame) -> DataFrame:
    """``(key, id)``: every two blocks of a leader's ids under a key of their own, but for blocks of one and the same group."""
    now = large.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    groups = now.groupBy("leader", "label").agg(F.count("*").alias("n"))
    # Large groups have blocks of their own, the others share some.
    groups = groups.withColumn("group", F.when(F.col("n") > BLOCK // 2, F.xxhash64("label")))
    # xxhash64 of no value is a number too, so both kinds join by it.
    groups = groups.withColumn("share", F.xxhash64("group"))
    shares = groups.groupBy("leader", "share").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
    groups = groups.select("leader", "label", "group", "share").join(shares, ["leader", "share"]).drop("share")
    number = F.pmod(F.when(F.col("group").isNull(), F.xxhash64("label")).otherwise(F.xxhash64("id")), F.col("blocks"))
    now = now.join(groups, ["leader", "label"]).select("leader", "id", "group", F.xxhash64(F.col("group").isNull(), "group", number).alias("block"))
    now = stage(now, "blocks")
    one = now.select("leader", "group", "block").distinct()
    other = one.select("leader", F.col("group").alias("group_b"), F.col("block").alias("block_b"))
    pairs = one.join(other, "leader").where((F.col("block") <= F.col("block_b")) & ~F.coalesce(F.col("group") == F.col("group_b"), F.lit(False)))
    pairs = pairs.select("leader", F.xxhash64("leader", "block", "block_b").alias("key"), F.explode(F.array_distinct(F.array("block", "block_b"))).alias("block"))
    return now.join(pairs, ["leader", "block"]).select("key", "id")
