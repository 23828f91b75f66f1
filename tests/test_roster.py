"""The current roster keeps the latest row per employee whatever the arrival order."""

from __future__ import annotations

import datetime as dt

from rosterflow.operators.roster import current_roster
from tests.helpers import as_multiset

SCHEMA = "id bigint, first_name string, floor bigint, exported_at timestamp_ntz, source_file string"
D = dt.datetime


def test_latest_row_wins(spark):
    rows = [
        (1, "old", 3, D(2026, 1, 1), "f1"),
        (1, "new", 4, D(2026, 3, 1), "f3"),
        (1, "late", 5, D(2026, 2, 1), "f9"),   # exported late, in a newer file, but older data
        (2, "a", 1, D(2026, 1, 5), "f1"),
        (2, "b", 1, D(2026, 1, 5), "f2"),      # same time, later file
        (3, None, None, D(2026, 1, 5), "f1"),
        (3, "z", 7, D(2026, 1, 5), "f1"),      # full tie: greatest remaining values win
        (None, "n", 1, D(2026, 9, 9), "f9"),
        (1000, "agency", 2, D(2026, 4, 1), "f4"),
        (1000, "agency", 2, D(2026, 4, 1), "f4"),
    ]
    got = current_roster(spark.createDataFrame(rows, SCHEMA)).collect()
    assert as_multiset(got) == as_multiset([
        (1, "new", 4, D(2026, 3, 1), "f3"), (2, "b", 1, D(2026, 1, 5), "f2"), (3, "z", 7, D(2026, 1, 5), "f1"),
        (1000, "agency", 2, D(2026, 4, 1), "f4")])


def test_roster_plan_aggregates_before_the_shuffle(spark):
    df = current_roster(spark.createDataFrame([], SCHEMA))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + \
        plan.count("SortAggregate") >= 2
