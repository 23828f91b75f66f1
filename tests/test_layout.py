"""Partition layout and the shared folder."""

from __future__ import annotations

from rosterflow.operators.layout import task_slots
from rosterflow.workspace import rebase, shared_dir


def test_shared_dir_follows_the_session_setting(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert rebase("s3a://b/x", shared_dir(spark)).startswith(shared_dir(spark) + "/b/x")


def test_workbook_listing_is_dealt_by_size_whatever_its_layout(spark):
    from pyspark.sql import functions as F

    from rosterflow.sources.workbooks import balance_files

    rows = spark.range(64).select(F.concat(F.lit("f"), F.col("id").cast("string")).alias("path"),
                                  F.lit(1000).cast("bigint").alias("length"),
                                  F.lit(b"x").alias("content"))
    for layout in (rows.coalesce(1), rows.repartition(task_slots(spark) * 2)):
        assert balance_files(layout).rdd.getNumPartitions() == task_slots(spark)
        assert balance_files(layout, target_bytes=1000).rdd.getNumPartitions() == 64
