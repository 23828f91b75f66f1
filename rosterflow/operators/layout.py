"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def task_slots(spark: SparkSession) -> int:
    """Number of tasks the session runs at once (shuffle partitions where that is unknown)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        # sessions without a SparkContext (Spark Connect) expose only the SQL settings
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
