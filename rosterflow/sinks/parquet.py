"""Parquet datasets written in parallel, replacing previous contents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rosterflow.sinks.csv import OutputOverlapsInput, overlapping_inputs


def sink_parquet(df: DataFrame, path: str, *, guard: bool = True) -> str:
    """Write ``df`` as a Parquet dataset at ``path``, replacing what was there."""
    if guard:
        clash = overlapping_inputs(df, path)
        if clash:
            raise OutputOverlapsInput(f"output {path} holds input files of the plan, e.g. {clash[0]}")
    df.write.mode("overwrite").parquet(path)
    return path
