"""Merkle manifest of a table: one digest for all rows, and proofs that a row belongs to it.

Rows become leaves of one tree per group, and the roots of these trees are the
leaves of a tree above them.  The manifest is a content-addressed graph of
records that name a digest's children.  A proof is found from the root down:
the digits of a leaf's rank choose a child at each level, and the children not
chosen are collected.  Both are done in storeys of ``STOREY`` levels; a block
of a storey fits into one task, whatever the size of its tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData
from pyspark.sql.window import Window

from rosterflow.llm.staging import attach_groups, staged

FANOUT = 2
STOREY = 12
BLOCK = FANOUT ** STOREY

# The digests left and right of a node among its parent's children, by level from the node up.
PATH = "array<struct<before:string,after:string>>"
Path = list[dict[str, str]]
RECORDS = "tree string, block bigint, size bigint, top boolean, digest string, children array<string>"


def digest(*parts: str) -> str:
    """SHA-256 of the joined parts, in lower-case hex."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: each ``-`` if NULL, else its bytes in UTF-8, ``:`` and the value."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def ranked(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``rank`` in their ``tree`` (from 0) and the tree's ``size``.

    Rows are sorted over the whole cluster, so a large tree fills many tasks.
    Pass a staged table whose columns ``order`` tell all rows apart.
    """
    sorted_ = staged(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                     .withColumn("place", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("place", 33)
    runs = sorted_.groupBy(tree, part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(tree)
    runs = runs.select(
        F.struct("part", tree).alias("run"), "rows", F.sum("rows").over(whole).alias("size"),
        (F.sum("rows").over(whole.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"))
    return (attach_groups(sorted_.withColumn("run", F.struct(part.alias("part"), tree)), staged(runs, "runs"), "run", "rows")
            .withColumn("rank", F.col("place") + F.col("shift")).drop("run", "rows", "shift", "place"))


def levels(size: int) -> int:
    """Levels above ``size`` nodes until one is left."""
    found = 0
    while size > 1:
        size = -(-size // FANOUT)
        found += 1
    return found


def _block_records(nodes: pa.Table) -> pa.Table:
    """Records of one block: every node made above its ``nodes``, or a lone node itself, without children."""
    rows = nodes.sort_by("rank")
    layer = rows["digest"].to_pylist()
    tree, rank, size = (rows[c][0].as_py() for c in ("tree", "rank", "size"))
    found: list[tuple[str, list[str]]] = [] if size > 1 else [(layer[0], [])]
    for _ in range(min(STOREY, levels(size))):
        runs = [layer[i:i + FANOUT] for i in range(0, len(layer), FANOUT)]
        layer = [digest(*run) for run in runs]
        found += zip(layer, runs)
    return pa.table({
        "tree": pa.array([tree] * len(found), pa.string()), "block": pa.array([rank // BLOCK] * len(found), pa.int64()),
        "size": pa.array([size] * len(found), pa.int64()), "top": [False] * (len(found) - 1) + [True],
        "digest": [d for d, _ in found], "children": pa.array([c for _, c in found], pa.list_(pa.string()))})


@dataclass
class Manifest:
    """The stored graph by storey, from the leaves up.

    ``records`` name the children of every ``digest`` of a block; ``nodes``
    say which node of the next storey the top of a block is.
    """

    records: list[DataFrame]
    nodes: list[DataFrame]
    root: str


def build_manifest(leaves: DataFrame) -> Manifest:
    """Manifest of ``leaves`` as ``ranked`` gives them: ``tree``, ``rank``, ``size`` and ``digest``.

    The root covers the trees in the order of their names.  The root of an
    empty table is the digest of nothing.
    """
    records, nodes = [], [leaves]
    above_trees = False
    while True:
        records.append(staged(_by_block(nodes[-1].select("tree", "rank", "size", "digest")).applyInArrow(
            _block_records, RECORDS), "manifest-records"))
        tops = records[-1].where("top")
        if tops.where(F.col("size") > BLOCK).isEmpty():
            if above_trees:
                root = tops.first()
                return Manifest(records, nodes[1:], root["digest"] if root else digest())
            above_trees = True
            of_all = tops.select(F.col("tree").alias("below"), "block", "digest", F.lit("").alias("tree"))
            nodes.append(staged(ranked(of_all, "tree", ["below"]), "manifest-nodes"))
        else:
            nodes.append(tops.select("tree", F.col("tree").alias("below"), "block", F.col("block").alias("rank"),
                                     F.ceil(F.col("size") / BLOCK).alias("size"), "digest"))


def descend(top: str, children: dict[str, list[str]], rank: int, depth: int) -> Path:
    """Siblings on the way that the last ``depth`` digits of ``rank`` lead from ``top`` down, in the order from the node up."""
    segment, node = [], top
    for level in range(depth - 1, -1, -1):
        run, digit = children[node], rank // FANOUT ** level % FANOUT
        segment.append({"before": "".join(run[:digit]), "after": "".join(run[digit + 1:])})
        node = run[digit]
    return segment[::-1]


def fold(node: str, path: Path) -> str:
    """The digest above a node that its path gives."""
    for level in path:
        node = digest(level["before"], node, level["after"])
    return node


def _block_paths(requests: pa.Table, records: pa.Table) -> tuple[list[Path], str]:
    """Path from each of a block's requests to the root, and the root of their tree."""
    children = dict(zip(records["digest"].to_pylist(), records["children"].to_pylist()))
    top = records.filter(records["top"]).to_pylist()[0]
    height = levels(top["size"])
    depth, above = min(STOREY, height), top["path"] or []
    found = [descend(top["digest"], children, rank, depth) + above for rank in requests["rank"].to_pylist()]
    return found, fold(top["digest"], above[:height - depth])


def _inner_paths(requests: pa.Table, records: pa.Table) -> pa.Table:
    level = pa.struct([("before", pa.string()), ("after", pa.string())])
    found = pa.array(_block_paths(requests, records)[0], pa.list_(level))
    return pa.table({"tree": requests["below"], "block": requests["block"], "path": found})


def prove(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """A proof for each of ``leaves``: ``id``, ``tree``, ``rank``, ``digest`` and the digest ``claimed`` for the row now.

    Returns ``id``, ``digest``, ``subroot`` (of the leaf's tree), ``root``,
    ``proof`` (digest of the siblings, from the leaf up) and ``folded_root``,
    which the claim gives with these siblings.  The claim holds if that is
    the root.
    """
    def proofs(requests: pa.Table, records: pa.Table) -> pa.Table:
        found, subroot = _block_paths(requests, records)
        claims = requests["claimed"].to_pylist()
        return pa.table({
            "id": requests["id"], "digest": requests["digest"], "subroot": pa.array([subroot] * len(found), pa.string()),
            "proof": pa.array([digest(*(level["before"] + level["after"] for level in path)) for path in found], pa.string()),
            "folded_root": pa.array(map(fold, claims, found), pa.string())})

    storeys = [r.withColumn("path", F.lit(None).cast(PATH)) for r in manifest.records]
    for i in range(len(storeys) - 1, 0, -1):
        paths = staged(_by_block(manifest.nodes[i - 1].select("tree", "rank", "below", "block")).cogroup(
            storeys[i].groupBy("tree", "block")).applyInArrow(_inner_paths, f"tree string, block bigint, path {PATH}"), "paths")
        storeys[i - 1] = manifest.records[i - 1].join(paths.withColumn("top", F.lit(True)), ["tree", "block", "top"], "left")
    return _by_block(leaves.select("id", "tree", "rank", "digest", "claimed")).cogroup(
        storeys[0].groupBy("tree", "block")).applyInArrow(
            proofs, "id bigint, digest string, subroot string, proof string, folded_root string").withColumn(
                "root", F.lit(manifest.root))


def _by_block(nodes: DataFrame) -> GroupedData:
    return nodes.groupBy("tree", F.floor(F.col("rank") / BLOCK).alias("block_of"))


def proved_rows(rows: DataFrame, id_: Column, group: Column, original: Column, claimed: Column) -> DataFrame:
    """Manifest of ``rows`` with one tree per ``group``, and ``prove`` for every row.

    ``original`` and ``claimed`` are leaf digests.  Leaves ascend by id within
    a tree, rows without an id first; rows that repeat an id go by their
    digests.  The tree of rows without a group comes first.
    """
    leaves = staged(rows.select(
        id_.cast("bigint").alias("id"), F.coalesce(F.concat(F.lit("."), group), F.lit("")).alias("tree"),
        original.alias("digest"), claimed.alias("claimed"), F.monotonically_increasing_id().alias("row")), "leaves")
    placed = staged(ranked(leaves, "tree", ["id", "digest", "row"]), "ranked-leaves")
    return prove(build_manifest(placed), placed)
