"""Jobs give whole, unrepeated results when tasks fail and are retried.

Runs in a separate process, because task retries need a session started
with a failure allowance (``local[4,3]``), and the test session has none.
"""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent('''
    import datetime as dt, sys, tempfile
    from pyspark.sql import SparkSession
    from pyspark import TaskContext
    from rosterflow.sources import workbooks as wb
    from rosterflow.sinks.csv import read_csv, sink_csv
    from tests.test_workbooks import _books

    spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4")
             .config("spark.checkpoint.dir", tempfile.mkdtemp()).getOrCreate())
    spark.sparkContext.setLogLevel("OFF")

    def flaky(batches):
        ctx = TaskContext.get()
        if ctx.attemptNumber() == 0 and ctx.partitionId() == 0:
            raise RuntimeError("task lost")  # made up for the test: a failure on the first attempt
        yield from batches

    rows = [(p, dt.datetime(2026, 1, 1), len(c), bytearray(c)) for p, c in _books().items()]
    schema = "path string, modification_time timestamp_ntz, length bigint, content binary"
    files = spark.createDataFrame(rows, schema).repartition(4)
    calm = sorted(map(tuple, wb.scan_excel(files).rows.collect()))
    shaky = sorted(map(tuple, wb.scan_excel(files.mapInArrow(flaky, files.schema)).rows.collect()))
    assert calm == shaky and len(calm) == 6, (len(calm), len(shaky))

    staff = spark.range(5000).selectExpr("id", "cast(id % 7 as string) as name").repartition(4)
    out = tempfile.mkdtemp() + "/o"
    sink_csv(staff.mapInArrow(flaky, staff.schema), out, lossless=True)
    back = read_csv(spark, out, staff.schema, lossless=True)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, staff.collect()))
    print("survived")
''')


def test_results_survive_task_failures():
    env = dict(os.environ, PYTHONPATH=REPO + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", SCRIPT], cwd=REPO, env=env, capture_output=True, text=True,
                          timeout=600)
    assert done.returncode == 0 and "survived" in done.stdout, done.stderr[-3000:]
