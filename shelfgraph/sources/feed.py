"""The catalog feed: book records delivered in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfgraph import schemas


def read_catalog_feed(spark: SparkSession, path: str) -> DataFrame:
    """Feed rows (id, batch_no, delivered_at, names, ..., editions), with the declared schema."""
    return spark.read.schema(schemas.CATALOG_FEED).parquet(path)


def read_search_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SEARCH_REQUESTS).parquet(path)


def read_lookup_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LOOKUP_REQUESTS).parquet(path)
