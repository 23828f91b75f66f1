"""Validation checks: each check fails on a table that is wrong in its way."""

from __future__ import annotations

from pyspark.sql import functions as F

from rosterflow.operators import checks
from rosterflow.operators.checks import (column_mean, multiset_audit, reconcile_groups, reconcile_tables,
                                         row_count, row_diff)
from rosterflow.operators.report import employee_report
from rosterflow.sources.seed import seed_rows
from tests.helpers import as_multiset
from tests.test_report import SEED


def _failed(checks_df):
    return sorted(r["check_name"] for r in checks_df.collect() if not r["passed"])


def test_counts_and_mean(spark):
    empty = spark.createDataFrame([], "x bigint")
    assert row_count(empty).first()[0] == 0
    assert column_mean(empty, "x").first()[0] is None
    df = spark.createDataFrame([(1,), (None,), (3,), (3,)], "x bigint")
    assert row_count(df).first()["row_count"] == 4
    assert column_mean(df, "x").first()["avg_x"] == 7 / 3


def test_reconcile_detects_each_kind_of_difference(spark):
    employees = seed_rows(spark, SEED)
    expected = employee_report(employees, 21)
    assert _failed(reconcile_tables(employee_report(employees, 21), expected)) == []
    assert _failed(reconcile_tables(employee_report(employees, 21).orderBy(F.desc("id")), expected)) == []
    assert _failed(reconcile_tables(employee_report(employees, 20), expected)) == ["mean:steps_to_desk"]
    doubled = employee_report(employees.unionAll(employees), 21)
    assert _failed(reconcile_tables(doubled, expected)) == ["row_count"]
    assert _failed(reconcile_tables(employee_report(employees, 21).drop("name"), expected)) == ["column_count"]
    renamed = employee_report(employees, 21).withColumnRenamed("name", "full_name")
    assert _failed(reconcile_tables(renamed, expected)) == ["unexpected_columns"]


def test_reconcile_values_and_null_means(spark):
    a = spark.createDataFrame([(1, None)], "id bigint, steps_to_desk bigint")
    rows = {r["check_name"]: r for r in reconcile_tables(a, a).collect()}
    assert rows["mean:steps_to_desk"]["actual"] is None and rows["mean:steps_to_desk"]["passed"]
    assert rows["row_count"]["actual"] == 1.0 and rows["column_count"]["expected"] == 2.0


def test_reconcile_groups_one_set_per_group(spark):
    employees = seed_rows(spark, SEED)
    actual = employee_report(employees, 21)
    snaps = (employee_report(employees, 21).withColumn("snapshot_id", F.lit(1))
             .unionByName(employee_report(employees, 20).withColumn("snapshot_id", F.lit(2))))
    out = reconcile_groups(actual, snaps, ["snapshot_id"])
    failed = sorted((r["snapshot_id"], r["check_name"]) for r in out.collect() if not r["passed"])
    assert failed == [(2, "mean:steps_to_desk")]
    assert out.count() == 8


def test_row_diff_counts_repeats_and_nulls(spark):
    schema = "id bigint, name string, steps bigint"
    actual = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, None, None), (3, "x", 3)], schema)
    expected = spark.createDataFrame([(1, "a", 1), (2, None, None), (3, "X", 3)], schema)
    got = row_diff(actual, expected, ["id", "name", "steps"]).collect()
    assert as_multiset(got) == as_multiset([(1, "a", 1, 2, 1), (3, "x", 3, 1, 0), (3, "X", 3, 0, 1)])


def test_multiset_audit(spark):
    schema = "k bigint, v string"
    a = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], schema)
    b = spark.createDataFrame([(1, "a"), (2, ""), (3, "c")], schema)
    r = multiset_audit(a, b).first()
    assert (r.rows_in, r.rows_back, r.only_in_input, r.only_in_output) == (3, 3, 2, 2)


def test_group_summary(spark):
    from rosterflow.operators.checks import group_summary

    df = spark.createDataFrame([(1, "t1", 10), (1, "t1", None), (1, "t1", 20), (2, "t2", None), (2, "t2", None)],
                               "g bigint, at string, v bigint")
    got = {r.g: (r.at, r.row_count, r.avg_v) for r in group_summary(df, "g", "v", carry=("at",)).collect()}
    assert got == {1: ("t1", 3, 15.0), 2: ("t2", 2, None)}


def test_many_rows_are_compared_by_more_tasks_than_the_session_shuffles_to(spark, monkeypatch):
    monkeypatch.setattr(checks, "TASK_ROWS", 100)
    own = spark.range(2000).selectExpr("nullif(id, 7) AS id", "concat('row ', id) AS v")
    for repeated in (0, 500):
        left = own.unionByName(spark.range(repeated).selectExpr("-1L AS id", "'same' AS v"))
        counts = checks.multiset_counts(left, left.where("id IS NULL OR id <> 3"), ["id", "v"])
        assert counts.select(F.spark_partition_id()).distinct().count() > 8
        assert counts.where("left_count <> right_count").collect() == [(3, "row 3", 1, 0)]
        assert counts.where("id = -1").collect() == [(-1, "same", 500, 500)][:repeated]
        assert counts.count() == 2000 + bool(repeated)
        assert checks.multiset_audit(left, left).collect() == [(2000 + repeated, 2000 + repeated, 0, 0)]
