"""The workbook decoder reaches Python workers that cannot import the package."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent('''
    import sys
    sys.path.insert(0, {repo!r})   # only the driver process sees the package
    import datetime as dt, tempfile
    from pyspark.sql import SparkSession
    from rosterflow.sources import workbooks as wb
    from tests.test_workbooks import _books

    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.checkpoint.dir", tempfile.mkdtemp()).getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    rows = [(p, dt.datetime(2026, 1, 1), len(c), bytearray(c)) for p, c in _books().items()]
    files = spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")
    assert wb.scan_excel(files).rows.count() == 6
    assert wb.sheet_inventory(files).count() > 0
    print("shipped")
''')


def test_decoder_runs_where_workers_cannot_import_the_package():
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    with tempfile.TemporaryDirectory() as elsewhere:
        done = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=REPO)], cwd=elsewhere, env=env,
                              capture_output=True, text=True, timeout=600)
    assert done.returncode == 0 and "shipped" in done.stdout, done.stderr[-3000:]
