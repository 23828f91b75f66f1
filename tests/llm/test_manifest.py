"""Merkle manifests against trees built in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rosterflow.llm import manifest


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    found = [nodes]
    while len(nodes) > 1:
        nodes = [_digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        found.append(nodes)
    return found


def _siblings(levels, place):
    """Digits and siblings of a leaf, from the leaf up."""
    for nodes in levels[:-1]:
        yield place % 2, [n for i, n in enumerate(nodes) if i // 2 == place // 2 and i != place]
        place //= 2


def _fold(node, siblings):
    for digit, others in siblings:
        node = _digest(*others, node) if digit else _digest(node, *others)
    return node


@pytest.mark.parametrize("storey", [1, 2, 12])
def test_proofs_of_trees_of_all_shapes(spark, monkeypatch, storey):
    monkeypatch.setattr(manifest, "STOREY", storey)
    monkeypatch.setattr(manifest, "BLOCK", 2 ** storey)
    # trees of 9, 4, 1 and 2 rows; one row without an id, one without a text, and two equal ones
    groups = {None: [None, *range(8)], "": [20, 21, 22, 23], "a": [30], "é": [40, 40]}
    rows = [(i, g, None if i == 3 else f"text {i}") for g, ids in groups.items() for i in ids]
    docs = spark.createDataFrame(rows[::-1], "id bigint, tree string, digest string").repartition(3)
    leaf = manifest.leaf_digest(F.col("id"), F.col("digest"))
    claimed = F.when(F.col("id") % 5 == 2, manifest.leaf_digest(F.col("id"), F.lit("changed"))).otherwise(leaf)
    found = manifest.proved_rows(docs, F.col("id"), F.col("tree"), leaf, claimed).select(
        "id", "digest", "subroot", "root", "proof", "folded_root").collect()

    def written(*values):
        return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    trees = [_levels([written(i, None if i == 3 else f"text {i}") for i in ids]) for ids in groups.values()]
    above = _levels([tree[-1][0] for tree in trees])
    expected = []
    for k, (ids, tree) in enumerate(zip(groups.values(), trees)):
        for place, i in enumerate(ids):
            siblings = [*_siblings(tree, place), *_siblings(above, k)]
            claim = written(i, "changed") if i is not None and i % 5 == 2 else tree[0][place]
            expected.append((i, tree[0][place], tree[-1][0], above[-1][0], _digest(*(n for _, s in siblings for n in s)),
                             _fold(claim, siblings)))
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert {r.id for r in found if r.folded_root != r.root} == {2, 7, 22}


def test_one_row_is_its_own_root_and_no_row_has_no_proof(spark):
    docs = spark.createDataFrame([(1, "a")], "id bigint, tree string")
    leaf = manifest.leaf_digest(F.col("id"))
    one = manifest.proved_rows(docs, F.col("id"), F.col("tree"), leaf, leaf).first()
    assert one.digest == one.subroot == one.root == one.folded_root == _digest("1:1") and one.proof == _digest()
    assert manifest.proved_rows(docs.limit(0), F.col("id"), F.col("tree"), leaf, leaf).collect() == []
