"""Analyses of the job launcher's run log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def job_elapsed_report(runs: DataFrame) -> DataFrame:
    """Elapsed seconds of every recorded attempt, one row per ``run_id``.

    Log rows sharing a ``run_id`` are copies, so one is kept.
    ``elapsed_seconds`` is ``ended_at - started_at`` with microsecond
    fraction, NULL while the attempt has no end.  The difference is taken
    on the wall-clock values, independent of the session time zone.
    """
    uniq = runs.dropDuplicates(["run_id"])
    micros = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at"))
    return uniq.select(
        "run_id", "job_name", "attempt", "status", "started_at", "ended_at",
        (micros / F.lit(1_000_000.0)).cast("double").alias("elapsed_seconds"),
    )


def job_restart_plan(runs: DataFrame) -> DataFrame:
    """Jobs whose latest attempt did not finish successfully, to be run again.

    The latest attempt of a job has the greatest ``started_at``, ties broken
    by the greatest ``run_id``.  A job is listed when that attempt's status
    is not ``'succeeded'`` (NULL included) or it has no ``ended_at``.

    The latest attempt is picked with ``max`` over a struct ordered by
    ``(started_at, run_id)``: a hash aggregate whose partial step runs before
    the shuffle, so a job with a third of all attempts costs one small
    state per task instead of one huge window partition.
    """
    latest = runs.groupBy("job_name").agg(
        F.max(F.struct("started_at", "run_id", "status", "attempt", "ended_at")).alias("last")
    )
    last = F.col("last")
    done = (last["status"] == F.lit("succeeded")) & last["ended_at"].isNotNull()
    return latest.where(~F.coalesce(done, F.lit(False))).select(
        "job_name",
        last["run_id"].alias("run_id"),
        last["started_at"].alias("started_at"),
        last["status"].alias("status"),
        last["attempt"].alias("attempt"),
        (last["attempt"] + F.lit(1)).alias("next_attempt"),
    )


def output_clashes(runs: DataFrame, config: DataFrame) -> DataFrame:
    """Finished runs during which other runs began writing to the same output path.

    Output: ``run_id, job_name, output_path, started_at, ended_at`` and
    ``clashes``, the number of runs that started at or after the run's start
    and before its end.  Repeated log rows count once; runs of jobs without
    configuration are left out.

    Starts and ends are merged into one timeline per output path, on which a
    running count of starts gives each run's clashes as a difference, so no
    pairs of runs are made.  A path can hold a large part of all runs, so the
    count runs within a day; only the days' totals are added up across days.
    """
    paths = config.select("job_name", "output_path")
    known = (runs.select("run_id", "job_name", "started_at", "ended_at").distinct().join(paths, "job_name"))
    starts = known.groupBy("output_path", F.col("started_at").alias("at")).agg(F.count("*").alias("starts"))
    ends = known.where("ended_at IS NOT NULL").select("output_path", F.col("ended_at").alias("at")).distinct()
    timeline = starts.unionByName(ends.withColumn("starts", F.lit(0))).groupBy("output_path", "at").agg(
        F.sum("starts").alias("starts")).withColumn("day", F.to_date("at"))
    days = timeline.groupBy("output_path", "day").agg(F.sum("starts").alias("starts")).select(
        "output_path", "day", _sum_before(Window.partitionBy("output_path").orderBy("day")).alias("earlier_days"))
    within = _sum_before(Window.partitionBy("output_path", "day").orderBy("at"))
    before = timeline.withColumn("within", within).join(days, ["output_path", "day"]).select(
        "output_path", "at", (F.col("earlier_days") + F.col("within")).alias("before"))
    at_start = before.select("output_path", F.col("at").alias("started_at"), F.col("before").alias("from_start"))
    at_end = before.select("output_path", F.col("at").alias("ended_at"), F.col("before").alias("from_end"))
    # the run itself is among the starts from its own start on
    return (known.where("ended_at > started_at").join(at_start, ["output_path", "started_at"])
            .join(at_end, ["output_path", "ended_at"])
            .withColumn("clashes", F.col("from_end") - F.col("from_start") - 1).where("clashes > 0")
            .select("run_id", "job_name", "output_path", "started_at", "ended_at", "clashes"))


def _sum_before(window: WindowSpec) -> Column:
    """Sum of ``starts`` over all earlier rows of ``window``."""
    return F.coalesce(F.sum("starts").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
