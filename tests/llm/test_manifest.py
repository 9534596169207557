"""Merkle proofs against a plain recursive tree, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from caseflow.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each node the siblings before and after its way up."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, groups = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for i in range(len(run)):
                for leaf in owners[start + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            above.append(sha(*run))
            groups.append([leaf for owned in owners[start : start + 16] for leaf in owned])
        nodes, owners = above, groups
    return nodes[0], paths


@pytest.mark.parametrize("partition", [7, 100_000])
def test_proofs_match_a_plain_tree(spark, monkeypatch, partition):
    monkeypatch.setattr(manifest, "ROWS_PER_PARTITION", partition)
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "é": 257, "hot": 300}
    rows = [(source, i, sha(repr((source, i)))) for source, n in sizes.items() for i in range(n)]
    rows += [("hot", None, sha("none")), ("hot", 5, rows[-295][2]), ("hot", 5, sha("other"))]
    leaves = spark.createDataFrame([(*row, "clash") for row in rows], "source string, doc_id long, leaf string, path string").repartition(5)
    by_source = defaultdict(list)
    for source, doc_id, leaf in rows:
        by_source[source].append((doc_id is not None, doc_id or 0, leaf))
    order = sorted(by_source, key=lambda source: (source is not None, (source or "").encode()))
    trees = {source: tree([leaf for *_, leaf in sorted(by_source[source])]) for source in order}
    root, tops = tree([trees[source][0] for source in order])
    expected = sorted(
        (str(source), leaf, trees[source][0], root, path + top)
        for source, top in zip(order, tops, strict=True)
        for (*_, leaf), path in zip(sorted(by_source[source]), trees[source][1], strict=True)
    )
    found = manifest.proofs(leaves)
    assert sorted((str(row.source), row.leaf, row.subroot, row.root, [tuple(step) for step in row.path]) for row in found.collect()) == expected
    assert found.where(manifest.folded(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()


def test_few_rows(spark):
    leaves = spark.createDataFrame([("a", 1, sha("x"))], "source string, doc_id long, leaf string")
    (row,) = manifest.proofs(leaves).collect()
    assert (row.subroot, row.root, row.path) == (sha("x"), sha("x"), [])
    assert manifest.proofs(leaves.where("doc_id > 1")).isEmpty()


def test_leaf_hash(spark):
    rows = spark.createDataFrame([(1, None, "é", ""), (None, "a:b", None, "x" * 100_000)], "n long, a string, b string, c string")
    hashes = [row[0] for row in rows.select(manifest.leaf_hash(*map(F.col, rows.columns))).collect()]
    assert hashes == [sha("1:1-2:é0:"), sha("-3:a:b-100000:", "x" * 100_000)]
