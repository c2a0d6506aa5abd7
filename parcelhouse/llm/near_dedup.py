"""Near-duplicate documents, found through one-permutation MinHash.

One hash of each word shingle fills all bins of a signature; empty bins borrow from bins
that a second hash picks (optimal densification).  Bands of bins give buckets, and each
bucket first links its members to two centres only, so these pairs grow with the number of
members.  Members of a bucket that are still apart are then compared by the rare shingles
they share: two sets that are similar enough always share one of their rarest.  Candidates
are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.components import connected_components
from parcelhouse.llm.scratch import Scratch
from parcelhouse.llm.words import hash_words, mix
from parcelhouse.sources.tables import read_input

SHINGLE = 5
PERCENT = 80
BAND_ROWS = 7
MISS = 0.0005
FILTER_BITS = 1 << 26
COMMON_SHINGLES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(2**64 - 1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``size`` words.

    Words are split at ASCII white space and A-Z are lowered.  A text with fewer words is
    one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    hashes = hash_words(words)
    count = max(len(words) - size + 1, min(len(words), 1))
    out = np.zeros(count, np.uint64)
    for i in range(min(size, len(words))):
        out = mix(out + hashes[i : i + count] + _STEP)
    return np.unique(out)


def bands_for(percent: int, rows: int = BAND_ROWS, miss: float = MISS) -> int:
    """Bands that let a pair at the threshold share no bucket with probability ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** rows))


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The smallest hash of each bin; an empty bin takes that of a bin picked by hash."""
    mixed = mix(shingles)
    at = (mixed % np.uint64(bins)).astype(np.int64)
    out = np.full(bins, _EMPTY)
    np.minimum.at(out, at, mixed)
    full = np.zeros(bins, bool)
    full[at] = True
    todo, attempt = np.flatnonzero(~full), 1
    while len(todo):
        pick = (mix(todo.astype(np.uint64) + np.uint64(attempt << 32)) % np.uint64(bins)).astype(np.int64)
        found = full[pick]
        out[todo[found]] = out[pick[found]]
        todo, attempt = todo[~found], attempt + 1
    return out


def sign_documents(docs: DataFrame, size: int, bands: int) -> DataFrame:
    """Per document, its number of shingles, a 128-bit digest of the set, and its buckets."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.arange(1, 2 * BAND_ROWS, 2, dtype=np.uint64) * _STEP
        salt = np.arange(bands, dtype=np.uint64)
        for batch in batches:
            counts, digests, buckets = [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, size)
                counts.append(len(shingles))
                digests.append(xxhash.xxh3_128_hexdigest(shingles.tobytes()) if len(shingles) else None)
                if len(shingles):
                    bins = signature(shingles, bands * BAND_ROWS).reshape(bands, BAND_ROWS)
                    buckets.append(mix((mix(bins) * weights).sum(axis=1) + salt).view(np.int64))
                else:
                    buckets.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(buckets, pa.list_(pa.int64()))],
                ["key", "n", "digest", "buckets"],
            )

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInArrow(sign, f"key {kind}, n long, digest string, buckets array<bigint>")


def candidate_stars(shared: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of ids that are a bucket's centre and another member.

    One centre is the member with most company over all its buckets: in a family of copies
    that is the text that most others are close to.  The other one is picked by a hash.
    """
    company = shared.groupBy("id").agg(F.sum("size").alias("company"))
    centres = shared.join(company, "id").groupBy("bucket").agg(
        F.min_by("id", F.struct(-F.col("company"), "id")).alias("dense"), F.min_by("id", F.xxhash64("id", "bucket")).alias("picked")
    )
    pairs = shared.join(centres, "bucket").select("id", F.explode(F.array("dense", "picked")).alias("centre"))
    return pairs.where("id <> centre").select(F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b")).distinct()


def members_apart(shared: DataFrame, components: DataFrame) -> DataFrame:
    """Columns id and component of the members of buckets that span several components.

    Two members alone in a bucket have been compared already.
    """
    named = shared.where("size > 2").join(components.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("id", "bucket", F.coalesce("component", "id").alias("component"))
    split = named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return named.join(split, "bucket").select("id", "component").distinct()


def common_shingles(texts: DataFrame, size: int, most: int = COMMON_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingles that many texts hold, and the rank of each by its number of texts."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text, size) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))], ["shingle"])

    counted = texts.select("text").mapInArrow(split, "shingle long").groupBy("shingle").count().where("count > 4")
    top = counted.orderBy(F.desc("count"), "shingle").limit(most).select("shingle").toArrow()
    shingles = top.column(0).to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], (len(shingles) - order).astype(np.int32)


def rarest_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The rarest shingles of each text (id, component, text), with their place in it.

    All texts order their shingles alike, the common ones last.  Of two sets that are
    similar enough, the first shingle they share is among these of both, and ``short`` is
    true for it in the smaller set.  This holds for any order; rare ones keep groups small.
    """
    common = texts.sparkSession.sparkContext.broadcast(common_shingles(texts, size))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks = common.value
        for batch in batches:
            picked, sizes, places, shorts, rows = [np.empty(0, np.uint64)], [], [], [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                shingles = shingle_set(text, size)
                n, rank = len(shingles), np.zeros(len(shingles), np.int32)
                if len(known):
                    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    rank = np.where(known[at] == shingles, ranks[at], 0)
                count = n + 1 + -n * percent // 100 if n else 0
                picked.append(shingles[np.argsort(rank, kind="stable")[:count]])
                sizes += [n] * count
                places += range(count)
                shorts += [100 * place + percent * place <= (100 - percent) * n for place in range(count)]
                rows += [row] * count
            own = [batch.column(i).take(pa.array(rows, pa.int64())) for i in (0, 1)]
            rest = [pa.array(np.concatenate(picked).view(np.int64)), pa.array(sizes, pa.int64()), pa.array(places, pa.int64()), pa.array(shorts, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*own, *rest], ["id", "component", "shingle", "n", "place", "short"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "component", "text").mapInArrow(pick, f"id {kind}, component {kind}, shingle long, n long, place long, short boolean")


def candidates_apart(texts: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """Distinct pairs (a, b) of texts in different components that can be similar enough.

    Every such pair that is similar enough is among them.  The largest component of a
    shingle meets only the others, so a large group of copies is not paired with itself.
    """
    rare = scratch.keep(rarest_shingles(texts, size, percent), "rare")
    groups = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.mode("component").alias("largest"))
    met = rare.join(groups.where("low <> high"), "shingle").withColumn("main", F.col("component") == F.col("largest"))
    met = scratch.keep(met.drop("low", "high", "largest"), "met")
    scratch.drop("rare")
    sides = F.when(F.col("main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    small = met.where("short").withColumn("main", F.explode(sides)).alias("s")
    large = met.alias("l")
    fits = (
        (F.col("s.shingle") == F.col("l.shingle"))
        & (F.col("s.main") == F.col("l.main"))
        & (F.col("s.component") != F.col("l.component"))
        & (F.col("s.n") <= F.col("l.n"))
        & (F.least(F.expr("s.n - s.place"), F.expr("l.n - l.place")) * (100 + percent) >= F.expr("s.n + l.n") * percent)
    )
    return small.join(large, fits).select(F.greatest("s.id", "l.id").alias("a"), F.least("s.id", "l.id").alias("b")).distinct()


def confirm(size: int, percent: int):
    """A function of two texts: whether their shingle sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        shingles = lru_cache(64)(lambda text: shingle_set(text, size))
        out = []
        for a, b in zip(left.to_pylist(), right.to_pylist()):
            a, b = shingles(a), shingles(b)
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    return similar


def possible_members(keys: DataFrame, bits: int = FILTER_BITS):
    """A function of keys: false only for keys that are not in the one column of ``keys``.

    It reads a bitmap of hashed keys, whose size does not depend on the number of keys.
    """
    place = lambda key: F.pmod(F.xxhash64(key), F.lit(bits))
    at = place(keys[0]) + 1  # Spark numbers the bits of its bitmaps from 1
    maps = keys.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("map"))
    filled = np.zeros((bits // 32768, 4096), np.uint8)
    for row in maps.toLocalIterator():
        filled[row.part - 1] = np.frombuffer(row.map, np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(filled.ravel())

    @F.arrow_udf("boolean")
    def member(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[at >> 3] >> (at & 7) & 1).astype(bool))

    return lambda key: member(place(key))


def group_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """Columns ``key``, n_shingles, component_id and kept for every row of ``docs``.

    Documents are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the smallest key
    reachable by links.  Texts without words link with nothing.  Documents with equal sets
    are one class, compared once.  Rows with one key count as one document.
    """
    scratch = Scratch(docs.sparkSession, "near")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    signed = scratch.keep(sign_documents(rows, size, bands_for(percent)), "signed")
    first = signed.where("digest is not null and key is not null").groupBy("digest").agg(F.min("key").alias("id"))
    classes = scratch.keep(first, "classes")
    members = signed.join(classes, "digest").where("key = id").select("id", "buckets")
    placed = members.select("id", F.explode("buckets").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = scratch.keep(placed.join(sizes, "bucket"), "shared")
    pairs = scratch.keep(candidate_stars(shared), "pairs")
    involved = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    texts = scratch.keep(rows.where(possible_members(involved)(F.col("key"))), "texts")
    of = lambda side: texts.select(F.col("key").alias(side), F.col("text").alias(f"text_{side}"))
    linked = lambda pairs: pairs.join(of("a"), "a").join(of("b"), "b").where(confirm(size, percent)("text_a", "text_b")).select("a", "b")
    stars = connected_components(linked(pairs), scratch)
    apart = texts.withColumnRenamed("key", "id").join(members_apart(shared, stars), "id").select("id", "component", "text")
    apart = scratch.keep(apart, "apart")
    more = candidates_apart(apart, size, percent, scratch).join(pairs, ["a", "b"], "left_anti")
    links = linked(scratch.keep(more, "more")).union(stars.select("node", "component"))
    components = connected_components(links, scratch)
    scratch.drop("shared", "pairs", "texts", "apart", "met", "more")
    named = classes.join(components.withColumnRenamed("node", "id"), "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    out = signed.select("key", "n", "digest").join(named, "digest", "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("component", "key"))
    return out.select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest key.

    Of rows that repeat a key, one stays.  Rows with a null key all stay.
    """
    groups = Scratch(docs.sparkSession, "groups").keep(group_documents(docs, key, text, size, percent), "groups")
    dropped = groups.groupBy(key).agg(F.count("*").alias("n"), F.bool_and("kept").alias("kept")).where("n > 1 or not kept").dropna()
    dropped = Scratch(docs.sparkSession, "dropped").keep(dropped.select(key, "kept"), "dropped")
    # Most texts are in no group: they stay where they are instead of joining a shuffle.
    listed = possible_members(dropped.select(key))(docs[key])
    likely = docs.where(listed)
    again = likely.join(dropped.where("kept").select(key), key, "left_semi").dropDuplicates([key])
    others = likely.join(dropped.select(key), key, "left_anti")
    return docs.where(~listed).unionByName(others.select(docs.columns)).unionByName(again.select(docs.columns))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents at a similarity of 0.85 on shingles of three words."""
    return group_documents(read_input(spark, base_dir, "documents"), size=3, percent=85)
