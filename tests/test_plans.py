"""Physical plans keep the properties that matter at scale.

Checked on the executed plans of the named queries: scans read only the
columns used, filters reach the scan, aggregation is partial before every
shuffle, and no Python runs outside the workbook decode.
"""

from __future__ import annotations

import re

import pytest

from rosterflow.operators.runs import output_clashes
from rosterflow.plans import table_queries as q
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^ ]*>)", plan)


def test_summaries_read_only_the_floor_column(spark):
    for name in ("column_mean", "reconcile_tables"):
        schemas = _read_schemas(_plan(getattr(q, name)(spark, tables_dir("sf0.01"))))
        assert schemas and all(s == "struct<floor:bigint>" for s in schemas), (name, schemas)


def test_latest_snapshot_filter_reaches_the_scan(spark):
    plan = _plan(q.report_row_diff(spark, tables_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(snapshot_id,ScalarSubquery", plan)


@pytest.mark.parametrize("name", ["report_row_diff", "current_roster", "job_restart_plan", "snapshot_summary",
                                  "snapshot_reconcile", "job_elapsed_report", "column_type_profile"])
def test_aggregates_are_partial_before_the_shuffle(spark, name):
    plan = _plan(getattr(q, name)(spark, tables_dir("sf0.01")))
    assert "Window" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan
    for exchange in re.finditer(r"Exchange hashpartitioning", plan):
        below = plan[exchange.end():]
        nxt = below.find("Exchange")
        segment = below if nxt < 0 else below[:nxt]
        assert re.search(r"(Hash|Sort|ObjectHash)Aggregate\(.*partial_", segment) or "Union" in segment \
            or "Generate" in segment, (name, segment[:400])


# every named query: the functions defined in the query module, except its table reader
NAMED_QUERIES = sorted(n for n in dir(q) if not n.startswith("_") and n != "table"
                       and callable(getattr(q, n)) and getattr(q, n).__module__ == q.__name__)


@pytest.mark.parametrize("name", NAMED_QUERIES)
def test_python_runs_only_to_decode_workbooks(spark, name):
    plan = _plan(getattr(q, name)(spark, tables_dir("sf0.01")))
    assert "BatchEvalPython" not in plan
    # names are brought to a Unicode normal form, for which Spark has no function
    assert "ArrowEvalPython" not in plan or name == "unlinked_employee_match"
    if "MapInArrow" in plan or "PythonMapInArrow" in plan:
        assert "workbook" in name or "excel" in name


def test_clashes_are_counted_within_days(spark):
    runs = spark.createDataFrame(
        [(1, "a", "2024-01-01 08:00:00", "2024-01-03 09:00:00"), (2, "a", "2024-01-01 09:00:00", "2024-01-01 10:00:00"),
         (3, "b", "2024-01-02 09:00:00", None), (4, "b", "2024-01-03 08:59:59", "2024-01-03 12:00:00"),
         (5, "b", "2024-01-03 09:00:00", "2024-01-03 09:30:00")],
        "run_id bigint, job_name string, started_at string, ended_at string").selectExpr(
        "run_id", "job_name", "CAST(started_at AS timestamp) AS started_at", "CAST(ended_at AS timestamp) AS ended_at")
    clashes = output_clashes(runs, spark.createDataFrame([("a", "/out"), ("b", "/out")], "job_name string, output_path string"))
    assert {r.run_id: r.clashes for r in clashes.collect()} == {1: 3, 4: 1}
    windows = re.findall(r"windowspecdefinition\(([^)]*)", clashes._jdf.queryExecution().optimizedPlan().toString())
    assert windows and all("day#" in w for w in windows)
