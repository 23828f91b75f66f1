"""Configured batch jobs: source, transform and sink as one lazy plan per job.

Each job looks up its configuration row by exact name, builds its plan from
DataFrames it is given, writes with a single distributed action and logs the
elapsed seconds.  Errors propagate with their own type.  ``output_root``
places the configured output path under another folder (for sandboxes and
tests); without it the configured path is used as is.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.checks import reconcile_tables, row_diff
from rosterflow.operators.config import JobSettings, MisconfiguredJob, job_settings, require_factor
from rosterflow.operators.report import REPORT_COLUMNS, employee_report
from rosterflow.sinks.csv import overlapping_inputs, read_csv, sink_csv
from rosterflow.sinks.parquet import sink_parquet
from rosterflow.sources.seed import seed_employees
from rosterflow.sources.workbooks import IMPORT_HEADER, IMPORT_TYPES, scan_excel
from rosterflow.workspace import checkpointed, rebase

log = logging.getLogger("rosterflow.jobs")

# From the staff rows and the job's steps per floor to the table that the job writes.
Transform = Callable[[DataFrame, int], DataFrame]


class ChecksFailed(AssertionError):
    """A validation job found checks that did not pass."""


@contextmanager
def timed(job_name: str):
    """Log the elapsed seconds of a job run, also when it fails."""
    start = time.monotonic()
    try:
        yield
    except Exception:
        log.error("job %s failed after %.3f seconds", job_name, time.monotonic() - start)
        raise
    log.info("job %s took %.3f seconds", job_name, time.monotonic() - start)


def write_table(df: DataFrame, path: str, output_format: str, *, stage_overlap: bool = False) -> DataFrame:
    """Write ``df`` in ``output_format`` (lossless CSV or Parquet) and return it read back.

    With ``stage_overlap`` a plan that reads files under ``path`` is first
    materialised with a reliable checkpoint in the shared folder, so the
    overwrite cannot destroy data the plan still reads; otherwise such a
    write is refused.
    """
    if stage_overlap and overlapping_inputs(df, path):
        df = checkpointed(df)
    spark = df.sparkSession
    if output_format == "csv":
        sink_csv(df, path, lossless=True)
        return read_csv(spark, path, df.schema, lossless=True)
    if output_format == "parquet":
        sink_parquet(df, path)
        return spark.read.schema(df.schema).parquet(path)
    raise ValueError(f"unsupported output format {output_format!r}")


def etl_job(spark: SparkSession, config: DataFrame, job_name: str, staff: str | DataFrame,
            output_root: str | None = None, transform: Transform = employee_report) -> DataFrame:
    """Staff export to a report, written where the job's configuration says.

    Reads every staff row with its stored schema, hands the rows and the
    configured factor to ``transform`` (by default the steps-to-desk report)
    and writes the result in the configured format to the configured output
    path, replacing it.  An unknown job or a NULL factor fails before
    any data is read; an output path that holds input files is refused.
    Returns the report as written.
    """
    with timed(job_name):
        settings = job_settings(config, job_name)
        factor = require_factor(settings)
        source = spark.read.parquet(staff) if isinstance(staff, str) else staff
        report = transform(source, factor)
        out = rebase(settings.output_path, output_root)
        return write_table(report, out, settings.output_format)


def demo_job(spark: SparkSession, config: DataFrame, job_name: str, records: DataFrame,
             output_root: str | None = None) -> DataFrame:
    """Seed records to employee table to report, written as the job's CSV output.

    The job's input and output may share a path; the write then stages the
    report first so it never deletes data the plan still reads.
    """
    with timed(job_name):
        settings = job_settings(config, job_name)
        factor = require_factor(settings)
        report = employee_report(seed_employees(records), factor)
        out = rebase(settings.output_path, output_root)
        return write_table(report, out, settings.output_format, stage_overlap=True)


def fixture_tables_write(spark: SparkSession, records: DataFrame, output_dir: str,
                         steps_per_floor: int = 21) -> DataFrame:
    """Save the seeded employee table and its report as Parquet test fixtures.

    Writes ``employees`` and ``employees_report`` under ``output_dir``,
    replacing both; returns the report as written.
    """
    employees = seed_employees(records)
    sink_parquet(employees, f"{output_dir}/employees")
    stored = spark.read.parquet(f"{output_dir}/employees")
    report = employee_report(stored, steps_per_floor)
    sink_parquet(report, f"{output_dir}/employees_report")
    return spark.read.parquet(f"{output_dir}/employees_report")


def fixture_job(spark: SparkSession, config: DataFrame, job_name: str, records: DataFrame,
                output_root: str | None = None) -> DataFrame:
    """Configured form of ``fixture_tables_write``."""
    with timed(job_name):
        settings = job_settings(config, job_name)
        return fixture_tables_write(spark, records, rebase(settings.output_path, output_root),
                                    require_factor(settings))


def workbook_import_job(spark: SparkSession, config: DataFrame, job_name: str, files: DataFrame,
                        output_root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load the configured sheet of every workbook into one typed table and write it.

    The sheet is selected by its configured name.  Rejected files (legacy
    ``.xls``, corrupt, without the sheet, mismatched header) are written as a
    list with path and reason next to the output (``<output>_rejected``).
    Returns the rows written and the rejection list.
    """
    with timed(job_name):
        settings = job_settings(config, job_name)
        if not settings.sheet_name:
            raise ValueError(f"job {job_name!r} has no sheet_name")
        scan = scan_excel(files, sheet=settings.sheet_name, expected_header=IMPORT_HEADER)
        out = rebase(settings.output_path, output_root)
        rows = write_table(scan.rows, out, settings.output_format)
        rejected = write_table(scan.rejected, out.rstrip("/") + "_rejected", settings.output_format)
        return rows, rejected


def report_from_workbooks(spark: SparkSession, files: DataFrame, output_dir: str,
                          steps_per_floor: int = 21, sheet: str = "Import") -> tuple[DataFrame, DataFrame]:
    """Steps-to-desk report from every workbook's Import sheet, written as CSV.

    Output rows keep ``path`` and ``row_number`` so each report line traces
    back to its sheet row.  The rejection list goes to
    ``<output_dir>_rejected``.
    """
    scan = scan_excel(files, sheet=sheet, types=IMPORT_TYPES)
    report = employee_report(scan.rows, steps_per_floor, keep=("path", "row_number"))
    written = write_table(report, output_dir, "csv")
    rejected = write_table(scan.rejected, output_dir.rstrip("/") + "_rejected", "csv")
    return written, rejected


def workbook_report_job(spark: SparkSession, config: DataFrame, job_name: str, files: DataFrame,
                        output_root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Configured form of ``report_from_workbooks``: sheet, factor and output from the job's row."""
    with timed(job_name):
        settings = job_settings(config, job_name)
        if not settings.sheet_name:
            raise MisconfiguredJob(f"job {job_name!r} has no sheet_name")
        return report_from_workbooks(spark, files, rebase(settings.output_path, output_root),
                                     require_factor(settings), sheet=settings.sheet_name)


def snapshot_checks(staff: DataFrame, snapshots: DataFrame, snapshot_id: int | None = None,
                    steps_per_floor: int = 21) -> DataFrame:
    """Checks of the current report against one published snapshot (default: the latest)."""
    actual = employee_report(staff, steps_per_floor)
    if snapshot_id is None:
        chosen = snapshots.where(F.col("snapshot_id") == snapshots.select(F.max("snapshot_id")).scalar())
    else:
        chosen = snapshots.where(F.col("snapshot_id") == F.lit(snapshot_id))
    expected = chosen.select(*REPORT_COLUMNS)
    return reconcile_tables(actual, expected, mean_columns=("steps_to_desk",))


def publish_snapshot(spark: SparkSession, staff: DataFrame, path: str, steps_per_floor: int = 21) -> DataFrame:
    """Append the current report to the snapshots stored at ``path``, unless the latest one has the same rows.

    Staff rows without an id are left out.  Earlier snapshots are not touched.
    Returns all snapshots after the job.
    """
    with timed("snapshot_publish"):
        snapshots = spark.read.parquet(path)
        report = employee_report(staff.where("id IS NOT NULL"), steps_per_floor)
        last = snapshots.agg(F.max("snapshot_id")).first()[0]
        latest = snapshots.where(F.col("snapshot_id") == F.lit(last)).select(*REPORT_COLUMNS)
        if not row_diff(report, latest, REPORT_COLUMNS).isEmpty():
            published_at = staff.agg(F.max("exported_at")).first()[0]
            new = report.select(F.lit((last or 0) + 1).cast("bigint").alias("snapshot_id"),
                                F.lit(published_at).cast("timestamp_ntz").alias("published_at"), *REPORT_COLUMNS)
            new.write.mode("append").parquet(path)
        return spark.read.schema(snapshots.schema).parquet(path)


def report_test_job(spark: SparkSession, staff: DataFrame, snapshots: DataFrame,
                    snapshot_id: int | None = None, job_name: str = "report_test") -> DataFrame:
    """Validation job: fail with ``ChecksFailed`` unless every check passes.

    Only the four check rows reach the driver.
    """
    with timed(job_name):
        checks = snapshot_checks(staff, snapshots, snapshot_id)
        rows = checks.collect()
        failed = [r["check_name"] for r in rows if not r["passed"]]
        if failed:
            raise ChecksFailed(f"checks failed: {', '.join(sorted(failed))}")
        return checks


def validation_job(spark: SparkSession, config: DataFrame, job_name: str, source: tuple[DataFrame, DataFrame],
                   output_root: str | None = None, snapshot_id: int | None = None) -> DataFrame:
    """Configured validation: check the staff report against a published snapshot.

    ``source`` is ``(staff, snapshots)``.  The check rows are written to the
    configured output path, then the run fails with ``ChecksFailed`` if any
    check did not pass.
    """
    staff, snapshots = source
    with timed(job_name):
        settings = job_settings(config, job_name)
        checks = snapshot_checks(staff, snapshots, snapshot_id, require_factor(settings))
        written = write_table(checks, rebase(settings.output_path, output_root), settings.output_format)
        failed = [r["check_name"] for r in written.where(~F.col("passed")).collect()]
        if failed:
            raise ChecksFailed(f"checks failed: {', '.join(sorted(failed))}")
        return written


# Jobs with a runner of their own; every other configured job derives a table from the staff export.
JobRunner = Callable[..., object]
JOBS: dict[str, JobRunner] = {
    "demo_job": demo_job,
    "workbook_import": workbook_import_job,
    "annex_report": workbook_report_job,
    "fixture_refresh": fixture_job,
    "snapshot_check": validation_job,
}
# What each job reads: staff exports, seed records, a workbook folder, or staff plus snapshots.
JOB_INPUTS = {
    "demo_job": "seed_records", "fixture_refresh": "seed_records",
    "workbook_import": "workbooks", "annex_report": "workbooks",
    "snapshot_check": "staff_and_snapshots",
}


def run_job(spark: SparkSession, config: DataFrame, job_name: str, source, output_root: str | None = None,
            transform: Transform | None = None):
    """Run the configured job of exactly this name; an unknown name fails the run.

    With ``transform`` any configured job writes what the transform makes of
    the staff rows.
    """
    if transform is not None:
        return etl_job(spark, config, job_name, source, output_root=output_root, transform=transform)
    runner = JOBS.get(job_name, etl_job)
    return runner(spark, config, job_name, source, output_root=output_root)


__all__ = [
    "ChecksFailed", "JobSettings", "JOBS", "demo_job", "etl_job", "fixture_job",
    "fixture_tables_write", "report_from_workbooks", "report_test_job", "run_job", "snapshot_checks",
    "validation_job", "workbook_import_job", "workbook_report_job", "write_table",
]
