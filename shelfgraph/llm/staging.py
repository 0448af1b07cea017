"""Intermediate tables and fixed-size membership filters."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgraph import storage


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    This cuts the lineage: later steps survive the loss of any executor without
    computing ``df`` again.  Spark deletes the shuffle files of finished plans once the driver's garbage
    collector has found them, which it is asked to do here; they would otherwise pile up until the end.
    """
    spark = df.sparkSession
    path = storage.run_dir(spark, name)
    storage.STEPS.get([]).append(path)
    df.write.parquet(path)
    spark.sparkContext._jvm.java.lang.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stage what ``make`` returns, then delete the tables that were staged on the way to it.

    Nothing else that ``make`` staged may be in use afterwards.
    """
    steps: list[str] = []
    outer = storage.STEPS.set(steps)
    try:
        df = make()
    finally:
        storage.STEPS.reset(outer)
    result = stage(df, name)
    for path in steps:
        storage.delete_run_dir(df.sparkSession, path)
    return result


def membership(hashes: DataFrame, bits: int = 1 << 23) -> Callable[[Column], Column]:
    """A test "may this 64-bit hash be in ``hashes``?" that never says no wrongly.

    ``hashes`` has one BIGINT column.  The test reads a bitmap of ``bits`` bits (a
    power of two), so what each task receives has the same size whatever the input;
    a fuller bitmap lets more rows pass, and an exact join behind it decides.
    """
    (name,) = hashes.columns
    bit = F.col(name).bitwiseAND(F.lit(bits - 1))
    found = (hashes.select(F.shiftright(bit, 6).alias("word"), bit.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask")))
    every = hashes.sparkSession.range(0, bits // 64, 1, 4).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("mask"))
    dense = found.unionByName(every).groupBy("word").agg(F.expr("bit_or(mask)").alias("mask"))
    masks = dense.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "mask"))), lambda x: x["mask"])
                      .alias("masks"))
    bitmap = stage(masks, "membership").scalar()

    def test(value: Column) -> Column:
        at = value.bitwiseAND(F.lit(bits - 1))
        mask = F.get(bitmap, F.shiftright(at, 6).cast("int"))
        return F.getbit(mask, at.bitwiseAND(F.lit(63)).cast("int")) == 1

    return test
