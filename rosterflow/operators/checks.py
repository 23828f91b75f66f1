"""Validation of result tables: counts, means, reconciliation and row diffs.

All checks run as Spark aggregates with map-side partial aggregation, so only
partial states cross the network and only one small summary per group leaves
the executors.  Schema-level facts (column counts and names) are known when
the plan is built and enter it as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT_CHECKS = ("column_count", "row_count", "unexpected_columns")
# Rows of each side that one task compares, about.
TASK_ROWS = 500_000
ROW_BUCKETS = 1 << 16


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``: all rows, with repeats and NULLs; 0 when empty."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def column_mean(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """One row with the mean of the non-NULL values of ``column`` (NULL if none)."""
    return df.agg(F.avg(F.col(column)).cast("double").alias(alias or f"avg_{column}"))


def group_summary(df: DataFrame, group_by: str, mean_column: str, carry: Sequence[str] = (),
                  alias: str | None = None) -> DataFrame:
    """Row count and mean of one column per group, with columns constant within a group carried along.

    Output: ``group_by``, the ``carry`` columns, ``row_count`` (repeats
    counted) and ``avg_<mean_column>`` (NULLs ignored; NULL when a group
    has no values).  One hash aggregate with a partial step per task, so a
    group holding most rows costs one small state per task.
    """
    return df.groupBy(group_by).agg(
        *[F.max(c).alias(c) for c in carry],
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.avg(F.col(mean_column)).cast("double").alias(alias or f"avg_{mean_column}"),
    )


def _check_rows(names: Sequence[str]) -> Column:
    """Array of (check_name, value) structs for an unpivot with ``inline``."""
    return F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(f"`{n}`").cast("double").alias("value"))
        for n in names
    ])


def table_checks(df: DataFrame, mean_columns: Sequence[str], expected_columns: Sequence[str],
                 group_by: Sequence[str] = ()) -> DataFrame:
    """Summarise a table into check rows ``(*group_by, check_name, value)``.

    Checks: ``column_count``, ``row_count``, ``mean:<column>`` for each mean
    column and ``unexpected_columns``, the number of this table's columns
    (outside ``group_by``) absent from ``expected_columns``.
    """
    own = [c for c in df.columns if c not in group_by]
    unexpected = len([c for c in own if c not in set(expected_columns)])
    names = ["column_count", "row_count"] + [f"mean:{c}" for c in mean_columns] + ["unexpected_columns"]
    aggs = [
        F.lit(len(own)).alias("column_count"),
        F.count(F.lit(1)).alias("row_count"),
        *[F.avg(F.col(c)).alias(f"mean:{c}") for c in mean_columns],
        F.lit(unexpected).alias("unexpected_columns"),
    ]
    summary = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    return summary.select(*group_by, F.inline(_check_rows(names)))


def _passed(rel_tol: float) -> Column:
    a, e = F.col("actual"), F.col("expected")
    is_count = F.col("check_name").isin(*COUNT_CHECKS)
    close = F.abs(a - e) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(e))
    mean_ok = (a.isNull() & e.isNull()) | F.coalesce(close, F.lit(False))
    return F.when(is_count, F.coalesce(a == e, F.lit(False))).otherwise(mean_ok)


def reconcile_tables(actual: DataFrame, expected: DataFrame,
                     mean_columns: Sequence[str] = ("steps_to_desk",),
                     rel_tol: float = 1e-9) -> DataFrame:
    """Compare a result with an expected table, one row per check.

    Output ``check_name, actual, expected, passed``.  Counts must be equal;
    means pass when both are NULL or their relative difference is at most
    ``rel_tol`` (sums of doubles depend on partitioning, so exact equality
    would be flaky).  ``unexpected_columns`` counts actual columns missing
    from the expected table, and its expected value is 0.
    """
    a = table_checks(actual, mean_columns, expected.columns).withColumnRenamed("value", "actual")
    e = (table_checks(expected, mean_columns, expected.columns)
         .withColumnRenamed("value", "expected")
         .withColumn("expected", F.when(F.col("check_name") == "unexpected_columns", F.lit(0.0))
                     .otherwise(F.col("expected"))))
    # both sides hold one row per check, so the join is tiny whatever the table size
    joined = a.join(F.broadcast(e), "check_name")
    return joined.select("check_name", "actual", "expected", _passed(rel_tol).alias("passed"))


def reconcile_groups(actual: DataFrame, expected: DataFrame, group_by: Sequence[str],
                     mean_columns: Sequence[str] = ("steps_to_desk",),
                     rel_tol: float = 1e-9) -> DataFrame:
    """Reconcile one actual table against every group of an expected table at once.

    ``expected`` holds many expected tables told apart by ``group_by`` (for
    example one published snapshot per ``snapshot_id``).  One grouped
    aggregate summarises them all; the actual side is summarised once.  The
    join key is the check name, and the actual side has one row per check,
    so broadcasting it is safe at any scale.
    """
    expected_cols = [c for c in expected.columns if c not in group_by]
    a = table_checks(actual, mean_columns, expected_cols).withColumnRenamed("value", "actual")
    e = (table_checks(expected, mean_columns, expected_cols, group_by)
         .withColumnRenamed("value", "expected")
         .withColumn("expected", F.when(F.col("check_name") == "unexpected_columns", F.lit(0.0))
                     .otherwise(F.col("expected"))))
    joined = e.join(F.broadcast(a), "check_name")
    return joined.select(*group_by, "check_name", "actual", "expected", _passed(rel_tol).alias("passed"))


def multiset_counts(left: DataFrame, right: DataFrame, columns: Sequence[str],
                    left_name: str = "left_count", right_name: str = "right_count",
                    left_rows: int | None = None) -> DataFrame:
    """Occurrences of each distinct row on both sides, NULL equal to NULL.

    A tagged ``union`` and one ``groupBy`` on the whole row: partial
    aggregation collapses repeats before the shuffle, so a row repeated a
    billion times costs one partial state per task, not a hot partition.  If
    ``left`` has more rows than the session's shuffle partitions should take,
    as many tasks as it needs compare all rows but those it repeats that often.
    ``left_rows`` is their number; they are counted if it is not given.
    """
    cols = list(columns)
    tagged = (left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))))

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*cols).agg(
            F.sum("_l").cast("bigint").alias(left_name),
            F.sum("_r").cast("bigint").alias(right_name),
        )

    tasks = (left.count() if left_rows is None else left_rows) // TASK_ROWS + 1
    if tasks <= int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return counted(tagged)
    bucket = F.pmod(F.xxhash64(*cols), F.lit(ROW_BUCKETS))
    crowded = [r["bucket"] for r in left.groupBy(bucket.alias("bucket")).count().where(F.col("count") > TASK_ROWS).collect()]
    if not crowded:
        return counted(tagged.repartition(tasks, *cols))
    return (counted(tagged.where(~bucket.isin(crowded)).repartition(tasks, *cols))
            .unionByName(counted(tagged.where(bucket.isin(crowded)))))


def row_diff(actual: DataFrame, expected: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows whose number of occurrences differs between the two tables.

    Output: the row's columns, ``actual_count`` and ``expected_count`` (0
    when absent).  Text is compared exactly.
    """
    counts = multiset_counts(actual, expected, columns, "actual_count", "expected_count")
    return counts.where(F.col("actual_count") != F.col("expected_count"))


def multiset_audit(source: DataFrame, copy: DataFrame, columns: Sequence[str] | None = None,
                   source_rows: int | None = None) -> DataFrame:
    """One row comparing two tables as multisets of whole rows.

    ``rows_in``, ``rows_back``, and the rows (with multiplicity) found only
    in the source or only in the copy.  Pass ``source_rows``, the number of
    rows in the source, if it is known; it sets the number of tasks only.
    """
    cols = list(columns or source.columns)
    counts = multiset_counts(source, copy, cols, "n_in", "n_back", source_rows)
    return counts.agg(
        F.coalesce(F.sum("n_in"), F.lit(0)).cast("bigint").alias("rows_in"),
        F.coalesce(F.sum("n_back"), F.lit(0)).cast("bigint").alias("rows_back"),
        F.coalesce(F.sum(F.greatest(F.col("n_in") - F.col("n_back"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("only_in_input"),
        F.coalesce(F.sum(F.greatest(F.col("n_back") - F.col("n_in"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("only_in_output"),
    )
