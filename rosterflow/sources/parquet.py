"""Parquet datasets read with their stored schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def scan_parquet(spark: SparkSession, path: str | Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet dataset (file, folder or list of them) with its stored schema.

    Names, types, NULLs, text bytes and microsecond timestamps are kept as
    stored.  ``columns`` projects early; Spark would prune unused columns on
    its own, but naming them makes the read schema explicit.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df
