"""Every query with reference SQL gives the same multiset of rows as DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from rosterflow.plans import table_queries as q
from rosterflow.plans.oracle_sql import ORACLE_SQL
from tests.conftest import tables_dir
from tests.helpers import as_multiset

TABLES = ("staff", "staff_sheets", "workbooks", "job_config", "job_runs", "report_snapshots",
          "starter_records")


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in ORACLE_SQL if hasattr(q, n)))
def test_query_matches_sql(spark, scale, name):
    folder = tables_dir(scale)
    got = getattr(q, name)(spark, folder)
    expected = _duck(folder).execute(ORACLE_SQL[name]).fetchall()
    assert as_multiset(got.collect()) == as_multiset(expected)
