"""Locations for the files a job writes while it runs.

Jobs that materialise intermediate results (decoded workbooks, staged reports,
stream checkpoints) need a folder every executor can reach.  On a cluster that
is the folder named by ``spark.checkpoint.dir``; the library reads it from the
session and never invents a machine-local one there.  Only a local-mode
session without that setting gets a fresh private folder, so tests and
notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for intermediate files of this session."""
    configured = spark.conf.get(_CONF_KEY, None)
    try:
        sc = spark.sparkContext
    except Exception:
        # a session without a SparkContext (Spark Connect) must name the folder
        if configured:
            return configured.rstrip("/")
        raise RuntimeError(f"{_CONF_KEY} is not set: name a folder shared by all executors") from None
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set: name a folder shared by all executors "
            "(for example on HDFS or object storage) in the session configuration"
        )
    folder = tempfile.mkdtemp(prefix="rosterflow-")
    sc.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised with a reliable checkpoint in the shared folder.

    Cuts the lineage so later actions read the saved rows instead of
    recomputing them, and survives the loss of the executors that made them.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Like ``checkpointed``, but later steps read only the columns and rows
    they need.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """Return a new, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/rosterflow/{label}/{uuid.uuid4().hex}"


def rebase(path: str, root: str | None) -> str:
    """Place a configured path under ``root``; without a root keep it as is.

    ``s3a://bucket/a/b`` under ``/x`` becomes ``/x/bucket/a/b``; a local
    ``/a/b`` becomes ``/x/a/b``.  Jobs use this to run a production
    configuration against a sandbox folder.
    """
    if root is None:
        return path
    parsed = urlparse(path)
    rel = (parsed.netloc + parsed.path) if parsed.scheme else path
    return f"{root.rstrip('/')}/{rel.lstrip('/')}"
