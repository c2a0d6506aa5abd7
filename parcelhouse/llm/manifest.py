"""A Merkle tree over a dataset, with a proof for every row.

Rows are ranked within their group, and the digits of the ranks to the base 8 are grouped
away one after the other: each step nests the structs of up to 8 children in their parent.
That happens in blocks of a fixed number of rows, so no row and no task holds a whole
group.  The digests of the blocks are the leaves of the next, much smaller tree, and those
of the groups are the leaves of the last one.  Exploding the nested structs again, from
the top down, collects the proofs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.llm.scratch import Scratch

FAN = 8
LEVELS = 4
BLOCK = FAN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STEP = "struct<left:string,right:string>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and the value, or "-" for null."""
    texts = [v.cast("string") for v in values]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized).cast("binary"), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the steps of its proof."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step.left, own, step.right).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.left, step.right)), "").cast("binary"), 256)


def _rank(nodes: DataFrame, scratch: Scratch, order: Sequence[str]) -> DataFrame:
    """``nodes`` (tree and others) with their place in the tree from 0, and the tree's size.

    Rows are dealt by ranges and numbered inside each; what lies before a range comes from a
    table with a row per range and tree.
    """
    dealt = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = scratch.keep(dealt.withColumn("row", F.monotonically_increasing_id()), "ranked").withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", F.sum("n").over(tree).alias("size"), (before - F.col("first")).alias("shift"))
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _nest(nodes: DataFrame) -> DataFrame:
    """One row per tree and block: its digest and its nodes, nested by the digits of their places.

    All steps group within a block, so the rows move once.  A level with one node in the
    whole tree is that node, without a further digest.
    """
    digits = [F.floor(F.col("place") / FAN**k).cast("long") % FAN for k in range(LEVELS)]
    block = F.floor(F.col("place") / BLOCK).cast("long")
    rows = nodes.select("tree", "size", block.alias("block"), *[d.alias(f"digit{k}") for k, d in enumerate(digits)], "digest", F.col("item").alias("below"))
    rows = rows.repartition("tree", "block")
    for level in range(LEVELS):
        above = [f"digit{k}" for k in range(level + 1, LEVELS)]
        child = F.struct(F.col(f"digit{level}").alias("digit"), "digest", "below")
        rows = rows.groupBy("tree", "size", "block", *above).agg(F.sort_array(F.collect_list(child)).alias("below"))
        joined = F.sha2(F.array_join("below.digest", "").cast("binary"), 256)
        rows = rows.withColumn("digest", F.when(F.col("size") > FAN**level, joined).otherwise(F.col("below")[0].digest))
    return rows


def _unnest(blocks: DataFrame) -> DataFrame:
    """The nodes of nested blocks, each with the steps up to the root."""
    for level in reversed(range(LEVELS)):
        rows = blocks.select("size", "subroot", "root", "proof", F.col("below.digest").alias("run"), F.posexplode("below").alias("at", "node"))
        step = F.struct(F.array_join(F.expr("slice(run, 1, at)"), "").alias("left"), F.array_join(F.expr(f"slice(run, at + 2, {FAN})"), "").alias("right"))
        proof = F.when(F.col("size") > FAN**level, F.concat(F.array(step), "proof")).otherwise(F.col("proof"))
        blocks = rows.select("size", "subroot", "root", proof.alias("proof"), F.col("node.digest").alias("digest"), F.col("node.below").alias("below"))
    return blocks.select(F.col("below").alias("item"), "digest", "subroot", "root", "proof")


def _prove(nodes: DataFrame, scratch: Scratch, last: bool = False) -> DataFrame:
    """Columns item, digest, subroot, root and proof of ``nodes`` (tree, size, place, digest, item).

    ``last`` says that the nodes are the groups' own digests, whose tree ends at the root.
    """
    blocks = scratch.keep(_nest(nodes), "blocks")
    tops = blocks.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), "digest", F.struct("tree", "block").alias("item"))
    subroot = F.col("subroot")
    if (blocks.agg(F.max("size")).first()[0] or 0) > BLOCK:
        above = _prove(tops, scratch, last)
    elif last:
        above = tops.select("item", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(f"array<{STEP}>").alias("proof"))
    else:
        groups = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", "item")
        above = _prove(_rank(groups, scratch, ["name"]), scratch, last=True)
        subroot = F.col("digest")
    above = above.select("item.tree", "item.block", F.struct(subroot.alias("subroot"), "root", "proof").alias("above"))
    both = blocks.select("tree", "block", F.struct("size", "below").alias("nested")).unionByName(above, allowMissingColumns=True)
    met = both.groupBy("tree", "block").agg(F.first("nested", True).alias("nested"), F.first("above", True).alias("above"))
    return _unnest(met.select("nested.*", "above.*"))


def prove_rows(
    rows: DataFrame, key: str = "doc_id", group: str = "lang", fields: Sequence[str] = FIELDS, received: Column | None = None
) -> DataFrame:
    """Columns ``key``, leaf, subroot, root, proof and received for every row.

    ``leaf`` is the digest of the ``fields``.  In each group, rows ascend by key, and runs of 8
    digests become one until one is left, the group's ``subroot``; subroots, by group, become
    the ``root`` in the same way.  ``proof`` lists the digests to the left and right at every
    level.  ``received`` is a digest that came with the row, to be checked with
    :func:`fold_proof`; by default the leaf itself.

    Null keys and groups come first and form a group like any other.  Rows that share a key
    are ordered by their digests, so equal rows are interchangeable.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    leaf = leaf_digest(*[F.col(f) for f in fields])
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("digest"), (leaf if received is None else received).alias("received"))
    leaves = scratch.keep(leaves, "leaves")
    nodes = _rank(leaves, scratch, ["key", "digest"]).withColumn("item", F.struct("key", "received"))
    proved = _prove(nodes, scratch)
    return proved.select(F.col("item.key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof", "item.received")
