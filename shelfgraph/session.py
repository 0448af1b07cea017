"""Session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def cluster_settings(shuffle_partitions: int, checkpoint_dir: str) -> dict[str, str]:
    """Settings for a cluster run.

    ``shuffle_partitions`` should give tasks of a few hundred MB at the data size
    (for example 20,000 for tens of TB); adaptive execution coalesces small ones and
    splits skewed joins.  ``checkpoint_dir`` must be a shared folder (HDFS, S3, ...):
    jobs write their staged tables and checkpoints there.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": checkpoint_dir,
    }


def build_session(app_name: str, shuffle_partitions: int, checkpoint_dir: str) -> SparkSession:
    """A session with :func:`cluster_settings` applied (the master comes from spark-submit)."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in cluster_settings(shuffle_partitions, checkpoint_dir).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
