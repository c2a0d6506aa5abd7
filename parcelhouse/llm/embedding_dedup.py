"""Near-duplicate embeddings, found through random hyperplanes.

Vectors are hashed to the signs of their projections on random hyperplanes, in several
independent tables.  Vectors that share a bucket in any table are compared by their exact
cosine in double precision, and linked vectors form connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.components import connected_components
from parcelhouse.llm.scratch import Scratch
from parcelhouse.sources.tables import read_input

THRESHOLD = 0.93
RECALL = 0.998
BLOCK_ROWS = 512


def hash_plan(rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits per table and number of tables.

    The bits give unrelated vectors a bucket each, about; the tables let a pair exactly at
    the threshold meet in at least one of them with probability ``recall``.
    """
    bits = min(max(math.ceil(math.log2(max(rows, 1))), 6), 30)
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def bucket_signs(vectors: np.ndarray, bits: int, tables: int, seed: int = 7) -> np.ndarray:
    """One bucket number per vector and table; the planes depend on the dimension only."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def _pairs(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions within runs of equal values, by distance."""
    at, step = np.arange(len(group)), 1
    while len(at := at[at < len(group) - step]) and len(at := at[group[at] == group[at + step]]):
        yield at, at + step
        step += 1


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position connected with each of ``n`` positions by the pairs (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        np.minimum.at(after, root[a], low)
        np.minimum.at(after, root[b], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def compare_blocks(threshold: float):
    """A function over rows sorted by block that links the vectors of each block.

    It returns a row per vector: how many vectors it was linked with here, counted by their
    copies, and the smallest vector connected with it here, so its output is never larger
    than its input.  A pair counts only in the first table whose bucket it shares, and
    there in the block of its own two parts.
    """

    def link(rows: pa.Table) -> pa.RecordBatch:
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        group, part, table = rows["block"].to_numpy(), rows["part"].to_numpy(), rows["table"].to_numpy()
        low = rows["low"].to_numpy()
        high = rows["high"].to_numpy()
        wide = lambda c: rows[c].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        vectors, buckets = wide("vector").astype(np.float64), wide("buckets")
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        links, found = np.zeros(len(ids), np.int64), []
        for a, b in _pairs(group):
            own = np.minimum(part[a], part[b]) == low[a]
            own &= np.maximum(part[a], part[b]) == high[a]
            a, b = a[own], b[own]
            near = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= threshold
            a, b = a[near], b[near]
            first = (buckets[a] == buckets[b]).argmax(axis=1) == table[a]
            a, b = a[first], b[first]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            found.append((a, b))
        a, b = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2
        root = ids[_roots(len(ids), a, b)]
        linked = links > 0
        return pa.RecordBatch.from_arrays([pa.array(x[linked]) for x in (ids, links, root)], ["id", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            group = batch["block"].to_numpy()
            cut = int(np.searchsorted(group, group[-1])) if (group[:-1] <= group[1:]).all() else int(np.flatnonzero(group != group[-1])[-1]) + 1
            if cut or held and held[-1]["block"][-1].as_py() != group[0]:
                yield link(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield link(pa.Table.from_batches(held))

    return run


def link_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """Columns ``key``, n_links, component_id and kept for every row of ``vectors``.

    Vectors are linked when their labels are equal and not null and their cosine is at
    least ``threshold``.  Null or zero vectors, and vectors with null or non-finite
    components, link with nothing.  Equal vectors form one class, which is compared once
    however many copies it has; rows with one key count as copies of their own.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    digest = F.when(F.coalesce(valid, F.lit(False)), F.sha2(F.to_json(F.struct("label", F.transform("vector", lambda x: x + 0.0).alias("v"))), 256))
    rows = rows.withColumn("digest", digest)
    classes = rows.where("digest is not null and key is not null").groupBy("digest").agg(
        F.min("key").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    classes = scratch.keep(classes, "classes")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits, tables = hash_plan(largest, threshold, recall)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.diff(batch["vector"].offsets.to_numpy())
            buckets = np.zeros((len(batch), tables), np.int64)
            values = batch["vector"].flatten().to_numpy()
            starts = np.concatenate([[0], np.cumsum(size)])
            for n in np.unique(size):
                own = np.flatnonzero(size == n)
                own_vectors = values[starts[own][:, None] + np.arange(n)]
                own_vectors = own_vectors / np.abs(own_vectors).max(axis=1, keepdims=True)
                buckets[own] = bucket_signs(own_vectors, bits, tables)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * tables, pa.int32()), pa.array(buckets.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "buckets"])

    schema = ", ".join(f"{c} {t}" for c, t in classes.dtypes)
    signed = scratch.keep(classes.mapInArrow(hashed, f"{schema}, buckets array<bigint>"), "signed")
    # Only buckets with company travel on, and vectors of another dimension never meet.
    place = [F.xxhash64("label", F.size("vector"), "table", "bucket").alias("place"), "table"]
    slim = signed.select("id", "label", "vector", F.posexplode("buckets").alias("table", "bucket")).select("id", *place)
    sizes = slim.groupBy("place").count().where("count > 1")
    shared = slim.join(sizes, "place")
    # A large bucket is compared in parts, every pair of parts in a block of its own.
    parts = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    shared = shared.withColumn("part", F.pmod(F.xxhash64("id", "table"), parts).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    blocks = shared.select("id", "table", "part", low.alias("low"), high.alias("high"), F.xxhash64("place", low, high).alias("block"))
    full = blocks.join(signed.select("id", "copies", "vector", "buckets"), "id").repartition("block").sortWithinPartitions("block")
    id_kind = classes.schema["id"].dataType.simpleString()
    linked = scratch.keep(full.mapInArrow(compare_blocks(threshold), f"id {id_kind}, links long, root {id_kind}"), "links")
    scratch.drop("signed")
    components = connected_components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")), scratch)
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    of_class = classes.select("digest", "id", "copies").join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    out = rows.select("key", "digest").join(of_class, "digest", "left")
    grouped = F.col("key").isNotNull() & F.col("id").isNotNull()
    component = F.when(grouped, F.coalesce("component", "id")).otherwise(F.col("key"))
    return out.select(
        F.col("key").alias(key),
        F.when(grouped, F.col("copies") - 1 + F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"),
    )


def embedding_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.93."""
    return link_vectors(read_input(spark, base_dir, "embeddings"))
