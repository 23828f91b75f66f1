"""Steps shared by the corpus operators: staged tables and joins that survive hot keys."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.workspace import fresh_dir

# A group counts as hot from this share of all rows on, so at most HOT_GROUPS groups are.
HOT_GROUPS = 1000


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Cuts the lineage, survives lost executors and lets later steps read only
    the columns they use.  The files stay until the shared folder is cleaned.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str, label: str) -> DataFrame:
    """Like ``staged``, with the rows bucketed by ``key``, so that joins on it don't shuffle them again.

    The table leaves the session's catalog at once; its files stay.
    """
    spark = df.sparkSession
    table = f"{label}_{uuid.uuid4().hex}"
    (df.write.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).sortBy(key)
     .option("path", fresh_dir(spark, label)).saveAsTable(table))
    rows = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return rows


def text_of(column: str) -> Column:
    """The text column with NULL as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with their group's row, whatever a group's share of the rows.

    ``groups`` has one row per ``key`` and its number of rows in ``size``.
    Groups with at least 1/``HOT_GROUPS`` of all rows are broadcast: by
    counting, there are at most ``HOT_GROUPS`` of them.  The rest are joined
    by a shuffle in which no key is large.  Both inputs are read twice, so
    pass staged tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) * HOT_GROUPS >= F.lit(total)
    hot = groups.where(is_hot)
    by_broadcast = rows.join(F.broadcast(hot), key)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return by_broadcast.unionByName(others.join(groups.where(~is_hot), key))


def without_ids(docs: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """Rows of ``docs`` whose ``key`` is not in ``dropped``; rows without a key stay."""
    return docs.join(dropped.select(key), key, "left_anti").select(*docs.columns)
