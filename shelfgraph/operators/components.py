"""Groups of entities that links join, however long the chain between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgraph import storage


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table of its own, so that later rounds start from files instead of from all rounds before."""
    path = storage.run_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, root) for each id in ``links`` (a, b), root being the smallest id that links lead to.

    Rows with a null are ignored.  Every round sends each id's larger neighbours, then its smaller ones and
    the id itself, to the smallest of them ("large star" and "small star"), which about halves the
    distances, so a chain of n ids takes some log(n) rounds.  No step lists pairs of neighbours.
    """
    edges = _written(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state = None
    while True:
        # Large star: an id's larger neighbours move to its smallest neighbour.
        either = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = either.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
        larger = either.where("low > high").join(smallest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        larger = larger.distinct()
        # Small star: an id and its smaller neighbours move to the smallest of these.
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        moved = larger.join(smallest, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        edges = _written(moved.where("high <> low").distinct())
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if found == state:
            break
        state = found
    roots = edges.select(F.col("low").alias("id")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("root")).unionByName(roots.select("id", F.col("id").alias("root")))
