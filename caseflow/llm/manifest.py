"""Merkle tree over the rows of a dataset: one root for all, and a proof for each row.

Rows of a source are ranked. The digits of the rank, to the base of the tree's width, are grouped
away one after the other, so that each node holds its children as nested structs. That happens in
blocks of bounded size; the blocks' hashes are the leaves of the next tier, up to the root. Going
back down, each block is opened digit by digit and hands its siblings' hashes to every row. Rows
meet no join on the way; only blocks do, one for each 256 rows, to learn what lies above them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.sources.storage import stored

WIDTH = 16  # children of a node
DIGITS = 2  # of the rank, grouped away within a block
BLOCK = WIDTH**DIGITS
HASH = 64  # characters of a hash
ROWS_PER_PARTITION = 100_000  # ranked in one task, about


def hashed(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(*values: Column) -> Column:
    """Hash of a row's values: each with its length in bytes in front, or `-` for null."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return hashed(*map(field, values))


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add `place`, the rank from 0 within `tree`, and `total`, the tree's number of rows.

    A tree may span many partitions. Only the first and the last tree of a partition reach into
    others, so two rows for each partition are all that has to be known everywhere.
    """
    rows = stored(rows)
    parts = rows.count() // ROWS_PER_PARTITION + 1
    dealt = stored(rows.repartitionByRange(parts, "tree", *order).withColumn("part", F.spark_partition_id()))
    part, tree = Window.partitionBy("part"), Window.partitionBy("tree")
    edges = (
        dealt.groupBy("part", "tree").agg(F.count("*").alias("n"))
        .withColumns({"first": F.min("tree").over(part), "last": F.max("tree").over(part)})
        .where("tree in (first, last)")
    )
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = edges.select("part", "tree", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(tree).alias("whole"))
    own = Window.partitionBy("part", "tree")
    return (
        dealt.join(F.broadcast(spans), ["part", "tree"], "left")
        .withColumn("place", F.row_number().over(own.orderBy(*order)) - 1 + F.coalesce("before", F.lit(0)))
        .withColumn("total", F.coalesce("whole", F.count("*").over(own)))
        .select("tree", "place", "total", "hash", "item")
    )


def _run() -> Column:
    """The hashes of a node's children as one string."""
    return F.array_join(F.transform("nodes", lambda child: child["node"]["hash"]), "")


def _grouped(nodes: DataFrame) -> DataFrame:
    """One row for each block of BLOCK successive nodes: its hash, and its nodes as nested structs."""
    rows = nodes.select("tree", "total", F.expr(f"place div {BLOCK}").alias("block"), "place", F.struct("hash", "item").alias("node"))
    rows = rows.repartition("tree", "block")  # serves all groupings below
    for level in range(DIGITS):
        child = F.struct(F.expr(f"place % {WIDTH}").alias("digit"), "node")
        above = F.expr(f"place div {WIDTH}").alias("place")
        rows = rows.groupBy("tree", "total", "block", above).agg(F.sort_array(F.collect_list(child)).alias("nodes"))
        # A node that is alone in its tree already is the root.
        value = F.when(F.col("total") > WIDTH**level, hashed(_run())).otherwise(F.get("nodes", F.lit(0))["node"]["hash"])
        rows = rows.select("tree", "total", "block", "place", F.struct(value.alias("hash"), "nodes").alias("node"))
    return rows.select("tree", "total", "block", "node.hash", "node.nodes")


def _opened(blocks: DataFrame) -> DataFrame:
    """The items of blocks whose `path` and `top` are known, each with its own path."""
    for level in reversed(range(DIGITS)):
        one = blocks.select("tree", "total", "top", "path", _run().alias("run"), F.posexplode("nodes").alias("at", "child"))
        before = F.substring("run", F.lit(1), HASH * F.col("at"))
        after = F.substring("run", HASH * (F.col("at") + 1) + 1, F.length("run"))
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        path = F.when(F.col("total") > WIDTH**level, F.concat(step, "path")).otherwise(F.col("path"))
        blocks = one.select("tree", "total", "top", path.alias("path"), "child.node.nodes" if level else "child.node.item")
    return blocks.select("tree", "item", "top", "path")


def _climbed(nodes: DataFrame, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(tree, item, top, path) for each node; `crown` gives (tree, top, path) for the roots (tree, hash)."""
    blocks = stored(_grouped(nodes))
    if (blocks.agg(F.max("total")).first()[0] or 0) <= BLOCK:
        return _opened(blocks.join(crown(blocks.select("tree", "hash")), "tree"))
    total = F.ceil(F.col("total") / BLOCK).alias("total")
    above = _climbed(blocks.select("tree", F.col("block").alias("place"), total, "hash", F.struct("block").alias("item")), crown)
    return _opened(blocks.join(above.select("tree", "item.block", "top", "path"), ["tree", "block"]))


def proofs(leaves: DataFrame) -> DataFrame:
    """Add subroot, root and path to each row of `leaves` (source, doc_id, leaf, any others).

    The rows of a source, by doc_id, are the leaves of its tree, whose root is `subroot`; the
    subroots, by source, form the tree with the one `root`. `path` lists, from the leaf up, the
    hashes of the siblings before and after the way to the root. A null source is a source of its own and comes
    first, as does a null doc_id; rows equal in both are ordered by their hash, and repeated rows
    have a leaf each. Sixteen successive nodes have one parent, also where fewer are left; a lone
    node of a tree is its root. Without rows there is no proof. Columns named like the added ones
    are replaced.
    """
    kept = [name for name in leaves.columns if name not in ("subroot", "root", "path")]
    # The letter in front tells an empty source from a null one and keeps the order.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col("doc_id").alias("key"), F.col("leaf").alias("hash"), F.struct(*kept).alias("item"))

    def whole(roots: DataFrame) -> DataFrame:
        no_path = F.array().cast("array<struct<before: string, after: string>>")
        return roots.select("tree", F.struct(F.col("hash").alias("root")).alias("top"), no_path.alias("path"))

    def joined(roots: DataFrame) -> DataFrame:
        subroots = roots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "hash", F.struct("tree", F.col("hash").alias("subroot")).alias("item"))
        found = _climbed(_placed(subroots, "key"), whole)
        return found.select("item.tree", F.struct("item.subroot", "top.root").alias("top"), "path")

    return _climbed(_placed(rows, "key", "hash"), joined).select("item.*", "top.subroot", "top.root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its way lead to."""
    return F.aggregate(path, leaf, lambda value, step: hashed(step["before"], value, step["after"]))
