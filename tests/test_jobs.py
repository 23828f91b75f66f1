"""Configured jobs end to end: dispatch, writes, staging and validation."""

from __future__ import annotations

import logging
import os

import pytest
from pyspark.sql import functions as F

from rosterflow.operators.config import MisconfiguredJob, UnknownJob
from rosterflow.plans import jobs
from rosterflow.workspace import rebase
from tests.helpers import as_multiset
from tests.test_report import GOLDEN
from tests.test_runs_and_config import CONFIG_SCHEMA
from tests.test_seed import PAYLOADS
from tests.test_workbooks import _books, _files

# The eight demo employee records as JSON payloads.
SEED_PAYLOADS = [
    (i, f'{{"id": {i}, "first_name": "{f}", "second_name": "{s}", "floor": {fl}}}')
    for i, f, s, fl in [(1, "Dan", "Germain", 1), (2, "Dan", "Sommerville", 1), (3, "Alex", "Ioannides", 2),
                        (4, "Ken", "Lai", 2), (5, "Stu", "White", 3), (6, "Mark", "Sweeting", 3),
                        (7, "Phil", "Bird", 4), (8, "Kim", "Suter", 4)]
]


def _config(spark, root):
    # made-up job configuration; the object-store paths are rebased under a local folder
    rows = [
        ("demo_job", f"{root}/shared", f"{root}/shared", 21, None, "csv"),
        ("staff_report", None, "s3a://lake/staff/out", 21, None, "csv"),
        ("basement_report", None, "s3a://lake/base/out", None, None, "csv"),
        ("workbook_import", None, "s3a://lake/wb/out", None, "Import", "parquet"),
        ("fixture_refresh", None, "s3a://lake/fixtures", 21, None, "parquet"),
    ]
    return spark.createDataFrame(rows, CONFIG_SCHEMA)


def _staff(spark):
    return spark.createDataFrame([(1, " a", "b ", 2, "x"), (1, " a", "b ", 2, "x"), (None, None, None, None, "y")],
                                 "id bigint, first_name string, second_name string, floor bigint, desk string")


def test_rebase():
    assert rebase("s3a://bucket/a/b", "/x") == "/x/bucket/a/b"
    assert rebase("/my/path", "/x/") == "/x/my/path"
    assert rebase("/my/path", None) == "/my/path"


def test_etl_job_writes_lossless_csv_and_logs(spark, scratch, caplog):
    with caplog.at_level(logging.INFO, logger="rosterflow.jobs"):
        out = jobs.etl_job(spark, _config(spark, scratch), "staff_report", _staff(spark), output_root=scratch)
    assert as_multiset(out.collect()) == as_multiset([(1, " a b ", 42), (1, " a b ", 42), (None, "", None)])
    assert os.path.isdir(f"{scratch}/lake/staff/out")
    assert any("staff_report took" in m for m in caplog.messages)


def test_etl_job_fails_on_unknown_name_or_missing_factor(spark, scratch):
    config = _config(spark, scratch)
    with pytest.raises(UnknownJob):
        jobs.etl_job(spark, config, "Staff_Report", _staff(spark), output_root=scratch)
    with pytest.raises(MisconfiguredJob):
        jobs.etl_job(spark, config, "basement_report", _staff(spark), output_root=scratch)
    with pytest.raises(KeyError):
        jobs.run_job(spark, config, "no_such_job", _staff(spark), output_root=scratch)


def test_demo_job_by_name(spark, scratch):
    records = spark.createDataFrame(SEED_PAYLOADS, "record_id bigint, payload string")
    out = jobs.run_job(spark, _config(spark, scratch), "demo_job", records)
    assert as_multiset(out.collect()) == as_multiset(GOLDEN)
    assert os.path.isdir(f"{scratch}/shared")


def test_fixture_job_writes_both_tables(spark, scratch):
    records = spark.createDataFrame(SEED_PAYLOADS + PAYLOADS[8:9], "record_id bigint, payload string")
    out = jobs.run_job(spark, _config(spark, scratch), "fixture_refresh", records, output_root=scratch)
    assert as_multiset(out.collect()) == as_multiset(GOLDEN)
    assert spark.read.parquet(f"{scratch}/lake/fixtures/employees").count() == 8


def test_workbook_import_job(spark, scratch):
    rows, rejected = jobs.run_job(spark, _config(spark, scratch), "workbook_import", _files(spark, _books()),
                                  output_root=scratch)
    assert rows.count() == 6 and rejected.count() == 6
    assert spark.read.parquet(f"{scratch}/lake/wb/out").schema["start_date"].dataType.simpleString() == "timestamp_ntz"


def test_report_from_workbooks(spark, scratch):
    written, rejected = jobs.report_from_workbooks(spark, _files(spark, _books()), f"{scratch}/r")
    got = {(r.path, r.row_number): (r.id, r.name, r.steps_to_desk) for r in written.collect()}
    assert got[("in/a.xlsx", 2)] == (10000000001, "Ann  Lee ", 63)
    assert got[("in/a.xlsx", 4)] == (10000000002, "Ng", None)
    assert rejected.count() == 6


def test_report_test_job_fails_when_a_check_fails(spark):
    staff = _staff(spark)
    snap = jobs.employee_report(staff, 21).withColumn("snapshot_id", F.lit(7))
    assert jobs.report_test_job(spark, staff, snap).count() == 4
    drifted = jobs.employee_report(staff, 20).withColumn("snapshot_id", F.lit(8))
    with pytest.raises(jobs.ChecksFailed, match="mean:steps_to_desk"):
        jobs.report_test_job(spark, staff, snap.unionByName(drifted))


def test_validation_job_writes_checks_then_fails(spark, scratch):
    staff = _staff(spark)
    config = spark.createDataFrame([("snapshot_check", None, "s3a://lake/checks", 21, None, "csv")], CONFIG_SCHEMA)
    good = jobs.employee_report(staff, 21).withColumn("snapshot_id", F.lit(1))
    assert jobs.run_job(spark, config, "snapshot_check", (staff, good), output_root=scratch).count() == 4
    bad = good.unionByName(jobs.employee_report(staff, 20).withColumn("snapshot_id", F.lit(2)))
    with pytest.raises(jobs.ChecksFailed):
        jobs.run_job(spark, config, "snapshot_check", (staff, bad), output_root=scratch)
    assert spark.read.option("header", True).csv(f"{scratch}/lake/checks").count() == 4


def test_command_line_runs_a_job_and_fails_on_unknown_names(spark, scratch):
    from rosterflow.cli import main

    _config(spark, scratch).write.parquet(f"{scratch}/config")
    _staff(spark).write.parquet(f"{scratch}/staff")
    main(["--job-name", "staff_report", "--config", f"{scratch}/config", "--input", f"{scratch}/staff",
          "--output-root", f"{scratch}/out"])
    assert spark.read.option("header", True).csv(f"{scratch}/out/lake/staff/out").count() == 3
    with pytest.raises(KeyError):
        main(["--job-name", "Staff_Report", "--config", f"{scratch}/config", "--input", f"{scratch}/staff"])


def test_workbook_report_job_uses_the_configured_sheet_and_factor(spark, scratch):
    config = spark.createDataFrame([("annex_report", None, "s3a://lake/annex", 19, "Import", "csv")], CONFIG_SCHEMA)
    written, rejected = jobs.run_job(spark, config, "annex_report", _files(spark, _books()), output_root=scratch)
    got = {(r.path, r.row_number): r.steps_to_desk for r in written.collect()}
    assert got[("in/a.xlsx", 2)] == 3 * 19 and rejected.count() == 6


def test_any_configured_job_runs_with_a_transform_from_outside(spark, scratch):
    rows = [("Own Job ", None, "s3a://lake/own", 3, None, "parquet")]
    config = spark.createDataFrame(rows, CONFIG_SCHEMA)
    out = jobs.run_job(spark, config, "Own Job ", _staff(spark), output_root=scratch,
                       transform=lambda staff, factor: staff.selectExpr("desk", f"floor * {factor} AS steps"))
    assert as_multiset(out.collect()) == as_multiset([("x", 6), ("x", 6), ("y", None)])
    assert jobs.run_job(spark, config, "Own Job ", _staff(spark), output_root=scratch).columns == ["id", "name", "steps_to_desk"]
    with pytest.raises(KeyError):
        jobs.run_job(spark, config, "own job", _staff(spark), output_root=scratch)
