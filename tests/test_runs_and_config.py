"""Run-log analyses and configuration checks on small made-up logs."""

from __future__ import annotations

import datetime as dt

import pytest

from rosterflow.operators.config import MisconfiguredJob, UnknownJob, job_config_check, job_settings, require_factor
from rosterflow.operators.runs import job_elapsed_report, job_restart_plan
from tests.helpers import as_multiset

RUNS_SCHEMA = ("run_id bigint, job_name string, attempt int, started_at timestamp_ntz, ended_at timestamp_ntz, "
               "status string, steps_per_floor int, message string")
T = dt.datetime(2026, 3, 1, 10, 0, 0)


def _t(seconds: float) -> dt.datetime:
    return T + dt.timedelta(seconds=seconds)


RUNS = [
    (1, "a", 1, _t(0), _t(10.5), "failed", 21, "boom"),
    (2, "a", 2, _t(100), _t(160.000001), "succeeded", 21, None),
    (2, "a", 2, _t(100), _t(160.000001), "succeeded", 21, None),
    (3, "b", 1, _t(50), None, "running", 21, None),
    (4, "c", 1, _t(70), _t(80), None, 21, None),
    (5, "d", 3, _t(90), _t(95), "failed", 21, "x"),
    (6, "d", 4, _t(90), _t(99), "succeeded", 21, None),
    (7, "e", 1, _t(5), None, "succeeded", 21, None),
    (8, "A", 1, _t(1), _t(2), "failed", 21, None),
]


def test_restart_plan(spark):
    runs = spark.createDataFrame(RUNS, RUNS_SCHEMA)
    got = job_restart_plan(runs).collect()
    assert as_multiset(got) == as_multiset([
        ("b", 3, _t(50), "running", 1, 2), ("c", 4, _t(70), None, 1, 2), ("e", 7, _t(5), "succeeded", 1, 2),
        ("A", 8, _t(1), "failed", 1, 2)])


def test_restart_plan_is_a_hash_aggregate(spark):
    plan = job_restart_plan(spark.createDataFrame(RUNS, RUNS_SCHEMA))._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "Window" not in text and "Aggregate" in text


def test_elapsed_report(spark):
    got = {r.run_id: r.elapsed_seconds for r in job_elapsed_report(spark.createDataFrame(RUNS, RUNS_SCHEMA)).collect()}
    assert got == {1: 10.5, 2: 60.000001, 3: None, 4: 10.0, 5: 5.0, 6: 9.0, 7: None, 8: 1.0}


CONFIG_SCHEMA = ("job_name string, input_path string, output_path string, steps_per_floor int, sheet_name string, "
                 "output_format string")
CONFIG = [
    ("demo_job", "/p", "/p", 21, None, "csv"),
    ("Demo_Job ", "/p", "/p", 21, None, "csv"),
    ("good", "/in", "/out", 21, None, "csv"),
    ("sheet", "/in2", "/out2", None, "Import", "csv"),
    ("broken", None, "/out3", None, None, "parquet"),
    ("\ttabbed", "/i", "/o", 3, None, "csv"),
]


def test_config_check(spark):
    got = job_config_check(spark.createDataFrame(CONFIG, CONFIG_SCHEMA)).collect()
    assert as_multiset(got) == as_multiset([
        ("demo_job", "input_is_output"), ("demo_job", "name_clash"), ("Demo_Job ", "input_is_output"),
        ("Demo_Job ", "name_clash"), ("Demo_Job ", "name_not_trimmed"), ("broken", "missing_factor"),
        ("broken", "missing_input"), ("\ttabbed", "name_not_trimmed")])


def test_lookup_is_exact(spark):
    config = spark.createDataFrame(CONFIG, CONFIG_SCHEMA)
    assert job_settings(config, "good").output_path == "/out"
    with pytest.raises(UnknownJob):
        job_settings(config, "Good")
    with pytest.raises(UnknownJob):
        job_settings(config, "demo_job ")
    with pytest.raises(MisconfiguredJob):
        require_factor(job_settings(config, "broken"))
