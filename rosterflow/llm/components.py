"""Connected components of a large graph, by alternating star contractions in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.staging import attach_groups, staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Large-star steps hang the larger neighbours of each node on the smallest
    one, small-star steps the others, until only stars are left.  The number of
    edges never grows, and the steps needed grow with the logarithm of the
    longest path.  Loops and repeated edges do no harm.
    """
    edges = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = staged(_star(_star(both, larger_only=True), larger_only=False), "edges")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one root, and no root on another."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hung"), F.lit(0).alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("hung"), F.lit(1).alias("root")))
    return ends.groupBy("node").agg(F.sum("hung").alias("hung"), F.max("root").alias("root")).where(
        "hung + root > 1").isEmpty()


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang the neighbours ``b`` of each node ``a`` on the smallest of them and ``a``.

    With ``larger_only`` just those above ``a`` move, else ``a`` moves too.
    """
    edges = staged(edges, "edges")
    roots = staged(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"), F.count("*").alias("degree")),
                   "roots")
    hung = attach_groups(edges.where("b > a") if larger_only else edges, roots, "a", "degree").select("b", "root")
    if not larger_only:
        hung = hung.unionByName(roots.select(F.col("a").alias("b"), "root"))
    return hung.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
