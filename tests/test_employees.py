"""Employee history, and publishing a report only when it changed."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rosterflow.operators import employees
from rosterflow.operators.employees import daily_headcount, employee_history, employee_master, published_rows_checked
from rosterflow.plans.jobs import publish_snapshot
from tests.helpers import as_multiset

SCHEMA = ("id bigint, first_name string, second_name string, floor bigint, desk string, dept string, "
          "exported_at timestamp_ntz, source_file string")


def _staff(spark, rows):
    """Made-up export rows: id, first name, floor, time of export."""
    return spark.createDataFrame([(i, name, None, floor, None, "x", at, "f") for i, name, floor, at in rows], SCHEMA)


def test_history_joins_equal_neighbours_across_days(spark):
    at = [dt.datetime(2026, 1, day, hour) for day, hour in ((1, 8), (1, 9), (2, 8), (5, 8), (5, 9))]
    rows = [(1, "a", 1, at[3]), (1, "a", None, at[0]), (1, "a", None, at[1]), (1, "a", None, at[2]), (1, "a", None, at[4]),
            (1, "a", 1, at[3]), (2, "b", 2, at[1]), (None, "c", 3, at[0])]
    found = employee_history(_staff(spark, rows)).select("id", "valid_from", "valid_to", "floor").collect()
    assert as_multiset(found) == as_multiset([
        (1, at[0], at[3], None), (1, at[3], at[4], 1), (1, at[4], None, None), (2, at[1], None, 2)])


def _shuffles(df):
    """Shuffles in the plan of ``df``."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_history_shuffles_the_rows_once(spark):
    assert _shuffles(employee_history(_staff(spark, [(1, "a", 1, dt.datetime(2026, 1, 1))]))) == 1


def _many(seed):
    """Made-up exports of a few ids, often several a day, and reports published in between."""
    rng = random.Random(seed)
    times = [dt.datetime(2026, 1, 1) + dt.timedelta(hours=rng.randrange(240)) for _ in range(400)]
    staff = [(rng.choice([None, 1, 1, 1, 2, 3]), rng.choice([None, "a", "b"]), rng.choice([None, 1]), t) for t in times[:300]]
    return staff, [(k, t, rng.choice([1, 2, 3, 4]), rng.choice(["a", "b", ""]), rng.choice([None, 21])) for k, t in enumerate(times[250:])]


@pytest.mark.parametrize("rows_per_id", [0, 100, 10_000])
def test_ids_with_many_rows_give_the_same_history(spark, monkeypatch, rows_per_id):
    monkeypatch.setattr(employees, "ROWS_PER_ID", rows_per_id)
    staff, published = _many(3)
    history, states = [], {}
    for i, name, floor, at in sorted((r for r in staff if r[0]), key=lambda r: (r[0], r[3], r[1] or "", r[2] or 0)):
        states[i, at] = (name, floor)
    for (i, at), state in states.items():
        if not history or history[-1][0] != i or history[-1][3:] != state:
            if history and history[-1][0] == i:
                history[-1] = (*history[-1][:2], at, *history[-1][3:])
            history.append((i, at, None, *state))
    found = employee_history(_staff(spark, staff)).select("id", "valid_from", "valid_to", "first_name", "floor").collect()
    assert as_multiset(found) == as_multiset(history)
    snapshots = spark.createDataFrame(published, "snapshot_id bigint, published_at timestamp_ntz, id bigint, name string, "
                                                 "steps_to_desk bigint")
    expected = []
    for row in published:
        at = max((t for i, t in states if i == row[2] and t <= row[1]), default=None)
        name, floor = states.get((row[2], at), (None, None))
        valid = (None, None) if at is None else (name or "", floor and 21)
        expected.append((*row, at, *valid, "unknown" if at is None else "right" if row[3:] == valid else "wrong"))
    assert as_multiset(published_rows_checked(snapshots, _staff(spark, staff), 21).collect()) == as_multiset(expected)


def test_history_of_no_rows(spark):
    assert employee_history(_staff(spark, [])).collect() == []


def test_unchanged_report_is_published_once(spark, scratch):
    path, day = f"{scratch}/snapshots", dt.datetime(2026, 1, 1)
    spark.createDataFrame([], "snapshot_id bigint, published_at timestamp_ntz, id bigint, name string, "
                              "steps_to_desk bigint").write.parquet(path)
    staff = _staff(spark, [(1, "a", 2, day), (1, "a", 2, day), (None, "b", 1, day)])
    expected = as_multiset([(1, day, 1, "a", 42)] * 2)
    assert as_multiset(publish_snapshot(spark, staff, path).collect()) == expected
    assert as_multiset(publish_snapshot(spark, staff, path).collect()) == expected
    changed = _staff(spark, [(1, "a", 3, day)])
    assert as_multiset(publish_snapshot(spark, changed, path).collect()) == expected + as_multiset([(2, day, 1, "a", 63)])


def test_headcount_between_exports_and_after_the_last(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [(1, "a", 1, day + dt.timedelta(hours=8)), (2, "b", 1, day), (1, "a", 2, day + dt.timedelta(days=3)),
            (None, "c", 1, day + dt.timedelta(days=5))]
    found = {r.day.day: r.employees for r in daily_headcount(_staff(spark, rows), gone_after=3).collect()}
    assert found == {1: 2, 2: 2, 3: 2, 4: 1, 5: 1, 6: 1}
    assert daily_headcount(_staff(spark, [])).collect() == []


def test_headcount_takes_the_greatest_of_rows_exported_at_the_same_time(spark):
    rng, start = random.Random(4), dt.datetime(2026, 1, 1)
    rows = [(rng.choice([1, 2, 3, 4, None]), rng.choice(["a", "b", None]), None, rng.choice([1, 2, None]), None, rng.choice(["x", "y", None]),
             start + dt.timedelta(days=rng.randrange(15), hours=rng.choice([0, 8])), rng.choice("fg")) for _ in range(90)]
    rows += rows[:20]
    # exported at an unknown time, so before all others
    rows += [(5, "a", None, 1, None, dept, None, "f") for dept in "xy"] + [(5, "a", None, 1, None, None, start + dt.timedelta(days=5), "f")]
    rows += [(6, "a", None, 1, None, "x", None, "f")]

    def order(row):
        return [(value is not None, value) for value in (row[6], row[7], *row[1:6])]

    expected = {}
    for day in (start + dt.timedelta(days=k) for k in range(15)):
        expected |= {(day.date(), dept): 0 for dept in ("x", "y", None)}
        for employee in range(1, 6):
            last = max((r for r in rows if r[0] == employee and (r[6] is None or r[6] < day + dt.timedelta(days=1))), key=order, default=None)
            if last and (last[6] is None or (day.date() - last[6].date()).days < 3):
                expected[day.date(), last[5]] += 1
    found = daily_headcount(spark.createDataFrame(rows, SCHEMA), gone_after=3).collect()
    assert as_multiset(found) == as_multiset((*key, count) for key, count in expected.items())


def test_headcount_reads_no_names_if_the_time_tells_the_last_row(spark):
    rows = [(1, "a", 1, dt.datetime(2026, 1, 1, 8)), (1, "b", 1, dt.datetime(2026, 1, 1, 9)), (2, "c", 1, dt.datetime(2026, 1, 1, 8))]
    staff = _staff(spark, rows).withColumn("first_name", F.raise_error(F.lit("the names are read")).cast("string"))
    assert [r.employees for r in daily_headcount(staff).collect()] == [2]


def test_published_rows_meet_the_state_of_their_time(spark):
    at = [dt.datetime(2026, 1, day, hour) for day, hour in ((1, 8), (1, 9), (3, 8))]
    staff = _staff(spark, [(1, "a", 1, at[0]), (1, "b", None, at[1]), (2, "c", 3, at[2])])
    published = [(1, at[0], 1, "a", 21), (2, at[1], 1, "a", 21), (3, at[2], 1, "b", None), (3, at[2], 1, "b", None), (1, at[0], 2, "c", 63)]
    snapshots = spark.createDataFrame(published, "snapshot_id bigint, published_at timestamp_ntz, id bigint, name string, "
                                                 "steps_to_desk bigint")
    assert as_multiset(published_rows_checked(snapshots, staff, 21).collect()) == as_multiset([
        (*published[0], at[0], "a", 21, "right"), (*published[1], at[1], "b", None, "wrong"),
        (*published[2], at[1], "b", None, "right"), (*published[3], at[1], "b", None, "right"),
        (*published[4], None, None, None, "unknown")])


def test_published_rows_and_exports_are_shuffled_once(spark):
    snapshots = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), 1, "a", 21)], "snapshot_id bigint, published_at timestamp_ntz, "
                                                                                  "id bigint, name string, steps_to_desk bigint")
    assert _shuffles(published_rows_checked(snapshots, _staff(spark, [(1, "a", 1, dt.datetime(2026, 1, 1))]), 21)) == 1


def test_master_prefers_exports_and_the_last_sheet_row(spark):
    at = dt.datetime(2026, 1, 1)
    staff = _staff(spark, [(1, "old", 1, at), (1, None, 2, at + dt.timedelta(hours=1)), (None, "x", 1, at)])
    columns = "sheet_path row_number id first_name second_name floor start_date active badge rating".split()
    sheets = spark.createDataFrame(
        [("s1", 2, "1", "sheet", "", "9.0", "2020-01-02 00:00:00.000000", "TRUE", "0000007", ""),
         ("s1", 3, "7", "Ann", "Lee", "4.0", "", "no", "", ""), ("s2", 2, "7", "Ann", "Li", "5", "", "false", "0000008", ""),
         ("s2", 3, "x7", "Bob", "", "1", "", "", "", "")],
        ", ".join(f"{c} {'bigint' if c == 'row_number' else 'string'}" for c in columns))
    found = {r.id: (r.name, r.steps_to_desk, r.start_date is not None, r.active, r.badge, r.source)
             for r in employee_master(staff, sheets, 10).collect()}
    assert found == {1: ("", 20, True, True, "0000007", "both"), 7: ("Ann Li", 50, False, False, "0000008", "sheet")}
