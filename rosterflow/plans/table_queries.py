"""Named queries over a folder of the staff-report tables.

Each function takes a session and a folder holding the tables as Parquet
(``staff``, ``staff_sheets``, ``workbooks``, ``job_config``, ``job_runs``,
``report_snapshots``, ``starter_records``; one ``<name>.parquet`` each) and
returns a DataFrame.  Queries that write files put them in a fresh folder
under the session's shared folder and return what they wrote, read back
lazily, so the folder is left in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.numeric import scale_column as scale
from rosterflow.functions.text import concat_columns as concat
from rosterflow.functions.text import empty_to_null as blank_to_null
from rosterflow.functions.typing import column_type_profile as type_profile
from rosterflow.functions.typing import infer_types as infer
from rosterflow.operators import checks, config, employees, linkage, roster, runs
from rosterflow.operators.report import EMPLOYEE_COLUMNS, REPORT_COLUMNS
from rosterflow.operators.report import employee_report as report
from rosterflow.operators.report import project_columns as project
from rosterflow.plans import jobs
from rosterflow.sinks.csv import read_csv, sink_csv as write_csv
from rosterflow.sinks.parquet import sink_parquet
from rosterflow.sources import seed, workbooks
from rosterflow.sources.parquet import scan_parquet as read_parquet
from rosterflow.workspace import fresh_dir

FACTOR = 21
SHEET_COLUMNS = list(workbooks.IMPORT_HEADER)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, read with its stored schema."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _latest_snapshot(snapshots: DataFrame) -> DataFrame:
    latest = snapshots.select(F.max("snapshot_id")).scalar()
    return snapshots.where(F.col("snapshot_id") == latest)


# --- scans, cleaning and typing --------------------------------------------

def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff export exactly as stored."""
    return read_parquet(spark, f"{tables_dir.rstrip('/')}/staff.parquet")


def empty_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed sheet rows with zero-length strings turned into NULL."""
    return blank_to_null(table(spark, tables_dir, "staff_sheets"))


def infer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed sheet rows with each text column converted to its narrowest type."""
    return infer(table(spark, tables_dir, "staff_sheets"), SHEET_COLUMNS)


def column_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen type and filled / empty / NULL counts of each landed sheet column."""
    return type_profile(table(spark, tables_dir, "staff_sheets"), SHEET_COLUMNS)


# --- seed records -------------------------------------------------------------

def seed_table(spark: SparkSession, tables_dir: str, copies: int = 3) -> DataFrame:
    """Employee table bound from the starter records, fanned out to ``copies`` copies.

    The records left out are written, with their reason, to a fresh folder.
    """
    return seed.seed_table(table(spark, tables_dir, "starter_records"), copies,
                           rejected_path=fresh_dir(spark, "seed_rejected"))


def seed_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starter records that do not bind to the employee schema, with the reason."""
    return seed.seed_quarantine(table(spark, tables_dir, "starter_records"))


def seed_fanout_report(spark: SparkSession, tables_dir: str, copies: int = 3) -> DataFrame:
    """The steps-to-desk report over the fanned-out seed table."""
    fanned = seed.seed_table(table(spark, tables_dir, "starter_records"), copies)
    return report(fanned, FACTOR, keep=("record_id", "copy"))


# --- the report and its parts -------------------------------------------------

def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four employee columns of the staff export, in order."""
    return project(table(spark, tables_dir, "staff"), list(EMPLOYEE_COLUMNS))


def concat_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff ids with their display names."""
    staff = table(spark, tables_dir, "staff")
    return staff.select("id", concat("first_name", "second_name").alias("name"))


def scale_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff floors scaled by the steps-per-floor factor."""
    staff = table(spark, tables_dir, "staff")
    return staff.select("id", "floor", scale("floor", FACTOR).alias("scaled"))


def employee_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The steps-to-desk report of every staff row."""
    return report(table(spark, tables_dir, "staff"), FACTOR)


def current_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest staff row of each employee across all daily exports."""
    return roster.current_roster(table(spark, tables_dir, "staff"))


def employee_master_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff exports and roster sheets merged into one row per employee, written as Parquet."""
    merged = employees.employee_master(table(spark, tables_dir, "staff"), table(spark, tables_dir, "staff_sheets"), FACTOR)
    return spark.read.parquet(sink_parquet(merged, fresh_dir(spark, "employee_master")))


def employee_history_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each employee's names, floor, desk and department held, written as Parquet."""
    history = employees.employee_history(table(spark, tables_dir, "staff"))
    return spark.read.parquet(sink_parquet(history, fresh_dir(spark, "employee_history")))


# --- validation ---------------------------------------------------------------

def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of staff rows."""
    return checks.row_count(table(spark, tables_dir, "staff"))


def column_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean steps to desk over the report of every staff row."""
    rep = report(table(spark, tables_dir, "staff"), FACTOR)
    return checks.column_mean(rep, "steps_to_desk", "avg_steps_to_desk")


def reconcile_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report at 20 steps per floor checked against the report at 21."""
    staff = table(spark, tables_dir, "staff")
    return checks.reconcile_tables(report(staff, 20), report(staff, FACTOR))


def snapshot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and mean steps of each published snapshot."""
    snaps = table(spark, tables_dir, "report_snapshots")
    # one publication time per snapshot, carried along with the summary
    return checks.group_summary(snaps, "snapshot_id", "steps_to_desk", carry=("published_at",))


def snapshot_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current report checked against every published snapshot at once."""
    staff = table(spark, tables_dir, "staff")
    snaps = table(spark, tables_dir, "report_snapshots").select("snapshot_id", *REPORT_COLUMNS)
    return checks.reconcile_groups(report(staff, FACTOR), snaps, ["snapshot_id"])


def report_row_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows whose count differs between the current report and the latest snapshot."""
    staff = table(spark, tables_dir, "staff")
    latest = _latest_snapshot(table(spark, tables_dir, "report_snapshots")).select(*REPORT_COLUMNS)
    return checks.row_diff(report(staff, FACTOR), latest, list(REPORT_COLUMNS))


def report_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks of the current report against the latest published snapshot."""
    return jobs.snapshot_checks(table(spark, tables_dir, "staff"),
                                table(spark, tables_dir, "report_snapshots"))


def snapshot_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current report published beside a sandbox copy of the earlier snapshots."""
    path = sink_parquet(table(spark, tables_dir, "report_snapshots"), fresh_dir(spark, "snapshots"))
    return jobs.publish_snapshot(spark, table(spark, tables_dir, "staff"), path, FACTOR)


# --- CSV output ----------------------------------------------------------------

def sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff export written as lossless CSV and read back."""
    staff = table(spark, tables_dir, "staff")
    out = write_csv(staff, fresh_dir(spark, "sink_csv"), lossless=True)
    return read_csv(spark, out, staff.schema, lossless=True)


def sink_csv_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report written with Spark's plain CSV defaults, read back by a plain reader."""
    # no spreading: one file per input partition, as a plain Spark write gives
    rep = report(table(spark, tables_dir, "staff"), FACTOR)
    out = write_csv(rep, fresh_dir(spark, "sink_csv_plain"))
    return read_csv(spark, out, rep.schema)


def csv_roundtrip_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, rows back and rows lost either way for a lossless CSV round trip."""
    staff = table(spark, tables_dir, "staff")
    written = Observation()
    out = write_csv(staff.observe(written, F.count(F.lit(1)).alias("rows")), fresh_dir(spark, "csv_roundtrip"), lossless=True)
    back = read_csv(spark, out, staff.schema, lossless=True)
    return checks.multiset_audit(staff, back, source_rows=written.get["rows"])


# --- jobs and configuration -------------------------------------------------------

def job_config_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configuration issues that would fail a run or destroy its input."""
    return config.job_config_check(table(spark, tables_dir, "job_config"))


def job_restart_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jobs whose latest attempt did not finish successfully."""
    return runs.job_restart_plan(table(spark, tables_dir, "job_runs"))


def job_elapsed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elapsed seconds of every recorded attempt."""
    return runs.job_elapsed_report(table(spark, tables_dir, "job_runs"))


def etl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured ``staff_report`` job, run into a sandbox folder."""
    return jobs.etl_job(spark, table(spark, tables_dir, "job_config"), "staff_report",
                        table(spark, tables_dir, "staff"), output_root=fresh_dir(spark, "etl_job"))


def demo_job_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured ``demo_job`` run by name, into a sandbox folder."""
    return jobs.run_job(spark, table(spark, tables_dir, "job_config"), "demo_job",
                        table(spark, tables_dir, "starter_records"),
                        output_root=fresh_dir(spark, "demo_job"))


def fixture_tables_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee and report fixtures saved as Parquet from the starter records."""
    return jobs.fixture_tables_write(spark, table(spark, tables_dir, "starter_records"),
                                     fresh_dir(spark, "fixtures"), FACTOR)


def daily_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees of every department on every day of the exported period."""
    return employees.daily_headcount(table(spark, tables_dir, "staff"))


def snapshot_history_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published report row beside the employee's state at its publication."""
    return employees.published_rows_checked(table(spark, tables_dir, "report_snapshots"), table(spark, tables_dir, "staff"), FACTOR)


def unlinked_employee_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet rows without a usable id, with the employee of the same or nearly the same name."""
    return linkage.unlinked_rows_matched(table(spark, tables_dir, "staff"), table(spark, tables_dir, "staff_sheets"))


def output_clash_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job runs during which another run began writing to the same output path."""
    return runs.output_clashes(table(spark, tables_dir, "job_runs"), table(spark, tables_dir, "job_config"))


# --- workbooks --------------------------------------------------------------------

def workbook_sheet_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheets of every readable workbook, with position and non-empty row count."""
    return workbooks.sheet_inventory(table(spark, tables_dir, "workbooks"))


def workbook_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import-sheet header of each workbook and whether it matches."""
    return workbooks.header_audit(table(spark, tables_dir, "workbooks"))


def workbook_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files the Import-sheet load rejects, with the reason."""
    return workbooks.quarantine(table(spark, tables_dir, "workbooks"))


def scan_excel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the Import sheets of all accepted workbooks.

    The rejected files are written, with path, length and reason, to a fresh folder.
    """
    scan = workbooks.scan_excel(table(spark, tables_dir, "workbooks"))
    scan.rejected.write.mode("overwrite").parquet(fresh_dir(spark, "scan_excel_rejected"))
    return scan.rows


def scan_excel_connector_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import-sheet rows typed by stored cell kind, as a cell-typed Excel reader gives them.

    The rejected files are written, with path, length and reason, to a fresh folder.
    """
    scan = workbooks.scan_excel_cell_types(table(spark, tables_dir, "workbooks"))
    scan.rejected.write.parquet(fresh_dir(spark, "cell_types_rejected"))
    return scan.rows


def workbook_import_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured ``workbook_import`` job, run into a sandbox folder."""
    rows, _ = jobs.workbook_import_job(spark, table(spark, tables_dir, "job_config"), "workbook_import",
                                       table(spark, tables_dir, "workbooks"),
                                       output_root=fresh_dir(spark, "workbook_import"))
    return rows


def report_from_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps-to-desk report of all workbook rows, written as CSV."""
    rows, _ = jobs.report_from_workbooks(spark, table(spark, tables_dir, "workbooks"),
                                         fresh_dir(spark, "workbook_report"), FACTOR)
    return rows


# --- streaming ---------------------------------------------------------------------

def staff_stream_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff export streamed through the incremental report job."""
    from rosterflow.streaming import jobs as streams

    work = fresh_dir(spark, "staff_stream")
    source = streams.single_file_glob(f"{tables_dir.rstrip('/')}/staff.parquet")
    return streams.staff_stream_report(spark, source, f"{work}/report", f"{work}/checkpoint", FACTOR)


def workbook_stream_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workbook listing streamed through the incremental import job."""
    from rosterflow.streaming import jobs as streams

    work = fresh_dir(spark, "workbook_stream")
    files = streams.landed_listing(spark, streams.single_file_glob(f"{tables_dir.rstrip('/')}/workbooks.parquet"))
    rows, _ = streams.workbook_stream_import(spark, files, f"{work}/rows", f"{work}/rejected",
                                             f"{work}/checkpoint")
    return rows
