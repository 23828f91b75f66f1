"""CSV sink: lossless round trips, raw text, overwrite and the input guard."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rosterflow.operators.checks import multiset_audit
from rosterflow.plans.table_queries import csv_roundtrip_audit

SCHEMA = "k bigint, v string, t timestamp_ntz"
# made-up values that plain CSV settings would damage
VALUES = [
    (1, None, dt.datetime(2026, 1, 1, 0, 0, 0, 123456)),
    (2, "", None),
    (3, " pad ", dt.datetime(2026, 5, 1, 12, 0, 0, 1)),
    (4, "a,b", None),
    (5, 'say "hi"', None),
    (6, "two\nlines", None),
    (7, "\\N", None),
    (8, "\ttab ", None),
    (9, "Zoë 李", None),
    (None, "crlf\r\nend", None),
    (9, "Zoë 李", None),
]


def _parts(path):
    return [os.path.join(path, f) for f in sorted(os.listdir(path)) if f.startswith("part-")]


@pytest.mark.parametrize("rows", [[], VALUES])
def test_the_audit_counts_rows_as_it_writes_them(spark, scratch, monkeypatch, rows):
    staff = spark.createDataFrame(rows, SCHEMA)
    staff.write.parquet(f"{scratch}/staff.parquet")
    with monkeypatch.context() as patched:
        patched.setattr(type(staff), "count", lambda self: pytest.fail("the rows were read again to count them"))
        audit = csv_roundtrip_audit(spark, scratch)
    assert audit.collect() == [(len(rows), len(rows), 0, 0)]
