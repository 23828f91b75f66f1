"""rosterflow: batch and streaming ETL for staff rosters on Apache Spark.

The library loads staff exports (Parquet), folders of roster workbooks (.xlsx)
and keyword seed records into DataFrames, cleans and types their columns,
derives the steps-to-desk report, reconciles results against published
snapshots and writes them as CSV or Parquet.  Every step is a DataFrame
transformation, so Spark plans, partitions and runs the work; Python only
decodes workbook bytes inside executor tasks.
"""

__version__ = "0.1.0"

from rosterflow.functions.text import concat_columns, empty_to_null
from rosterflow.functions.typing import column_type_profile, infer_types
from rosterflow.operators.checks import column_mean, reconcile_tables, row_count, row_diff
from rosterflow.operators.report import employee_report, project_columns
from rosterflow.operators.roster import current_roster
from rosterflow.plans.jobs import run_job
from rosterflow.sources.parquet import scan_parquet
from rosterflow.sources.seed import seed_table
from rosterflow.sources.workbooks import list_workbooks, read_workbooks, scan_excel

__all__ = [
    "column_mean", "column_type_profile", "concat_columns", "current_roster", "employee_report",
    "empty_to_null", "infer_types", "list_workbooks", "project_columns", "read_workbooks",
    "reconcile_tables", "row_count", "row_diff", "run_job", "scan_excel", "scan_parquet", "seed_table",
]
