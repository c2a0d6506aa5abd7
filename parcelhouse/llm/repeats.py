"""Removal of long byte strings that occur more than once in a corpus.

Every string of ``LENGTH`` bytes has an anchor, the part of it with the smallest hash, so
equal strings have equal anchors.  Anchors that occur once rule out all strings around
them.  Around the others strings are counted by hash: only the outer two where all
surroundings of an anchor are the same, since what lies between is then covered, and all
of them elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.scratch import Scratch
from parcelhouse.sources.tables import read_input

LENGTH = 200
ANCHOR = 100
SLICE = 1 << 19
FILTER_BITS = 1 << 27

_BASE = 0x9E3779B97F4A7C15 | 1
_SPAN = SLICE + LENGTH


def _powers(base: int) -> np.ndarray:
    out = np.full(_SPAN + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ x >> np.uint64(32)


class Strings(NamedTuple):
    """The strings of a slice of a text: their start, hashes, and anchors.

    The strings from ``low`` to ``high`` share an anchor; ``around`` is the hash of all the
    bytes that they cover.
    """

    start: int
    hashes: np.ndarray
    anchors: np.ndarray
    around: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _places(key: object, part: Strings) -> np.ndarray:
    """A number for each anchor that depends on the key of its text and its place there."""
    return _mix((part.start + part.low).astype(np.uint64) + np.uint64(xxhash.xxh3_64_intdigest(str(key))))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def strings_of(text: bytes) -> Iterator[Strings]:
    """All strings of a text, in slices of bounded size."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - LENGTH + 1, SLICE):
        part = data[start : start + SLICE + LENGTH - 1]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[part] * _POWER[: len(part)])])
        hashed = lambda size: (sums[size:] - sums[:-size]) * _INVERSE[: len(part) - size + 1]
        short = hashed(ANCHOR)
        order = _mix(short) >> np.uint64(20) << np.uint64(20) | np.arange(len(short), dtype=np.uint64)
        at = (_sliding_min(order, LENGTH - ANCHOR + 1) & np.uint64((1 << 20) - 1)).astype(np.int64)
        low = np.flatnonzero(np.diff(at, prepend=-1))
        high = np.append(low[1:], len(at)) - 1
        around = _mix((sums[high + LENGTH] - sums[low]) * _INVERSE[low] + (high - low).astype(np.uint64))
        yield Strings(start, hashed(LENGTH), short[at[low]], around, low, high)


def bitmap(hashes: DataFrame, bits: int) -> Broadcast:
    """The hashes in the one column, as a bitmap of a fixed size on every executor."""
    at = F.pmod(hashes[0], F.lit(bits)) + 1  # Spark numbers the bits of its bitmaps from 1
    maps = hashes.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("map"))
    filled = np.zeros((bits // 32768, 4096), np.uint8)
    for row in maps.toLocalIterator():
        filled[row.part - 1] = np.frombuffer(row.map, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(filled.ravel())


def _in(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes.view(np.int64) % (len(filled) * 8)).astype(np.int64)
    return (filled[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def holds(filled: Broadcast):
    """A function of hashes: false only for hashes that are not in the bitmap."""

    @F.arrow_udf("boolean")
    def member(hashes: pa.Array) -> pa.Array:
        return pa.array(_in(filled.value, hashes.to_numpy()))

    return member


def repeated_spans(docs: DataFrame, scratch: Scratch, bits: int = FILTER_BITS) -> DataFrame:
    """Per key, the starts of repeated strings, enough of them to cover all such strings.

    ``docs`` has the columns key and data (binary).
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(p.anchors, p.around, _places(k, p)) for k, t in zip(*(c.to_pylist() for c in batch.columns)) for p in strings_of(t)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found)], ["anchor", "around", "place"])

    held = scratch.keep(docs.select("key", "data").mapInArrow(anchors, "anchor long, around long, place long"), "anchors")
    found = held.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("around") == F.max("around")).alias("same")).where("n > 1")
    found = scratch.keep(found.select("anchor", "same"), "repeated")
    same, mixed = (bitmap(found.where(c).select("anchor"), bits) for c in ("same", "not same"))
    # Of equal surroundings with a mixed anchor, the one at the smallest place is the lender.
    lenders = held.where(holds(mixed)("anchor")).groupBy("around").agg(F.min("place").alias("place"))
    lending = bitmap(lenders.select(F.col("around").bitwiseXOR(F.col("place"))), bits)
    scratch.drop("anchors", "repeated")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(*(c.to_pylist() for c in batch.columns)):
                for part in strings_of(text):
                    many = _in(mixed.value, part.anchors)
                    every = many & _in(lending.value, part.around ^ _places(key, part))
                    ends = (many | _in(same.value, part.anchors)) & ~every
                    wanted = np.zeros(len(part.hashes) + 1, np.int64)
                    np.add.at(wanted, part.low[every], 1)
                    np.add.at(wanted, part.high[every] + 1, -1)
                    wanted = np.cumsum(wanted)[:-1]
                    wanted[part.low[ends]] = wanted[part.high[ends]] = 1
                    at = np.flatnonzero(wanted)
                    if len(at):
                        keys = pa.array([key], batch.column(0).type).take(pa.array(np.zeros(len(at), np.int64)))
                        yield pa.RecordBatch.from_arrays([keys, pa.array(at + part.start), pa.array(part.hashes[at].view(np.int64))], ["key", "start", "hash"])

    kind = docs.schema["key"].dataType.simpleString()
    placed = scratch.keep(docs.select("key", "data").mapInArrow(strings, f"key {kind}, start long, hash long"), "strings")
    repeated = placed.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    repeated = scratch.keep(repeated, "hashes")
    likely = placed.where(holds(bitmap(repeated, bits))("hash"))
    return likely.join(repeated, "hash").groupBy("key").agg(F.collect_list("start").alias("starts"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", bits: int = FILTER_BITS) -> DataFrame:
    """Columns ``key``, content (the bytes that stay), n_bytes, n_removed and n_spans.

    Every byte goes that a string of 200 bytes covers which also starts anywhere else, in
    the same text or another one; strings are judged on the input.  Null texts are empty.
    Keys must be unique: rows that share one would share their spans too.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data"))
    spans = repeated_spans(rows, Scratch(docs.sparkSession, "repeats"), bits)

    @F.arrow_udf("struct<content:binary,n_removed:long,n_spans:long>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for data, found in zip(texts.to_pylist(), starts):
            if not found.is_valid:
                out.append({"content": data, "n_removed": 0, "n_spans": 0})
                continue
            at = np.unique(found.values.to_numpy())
            split = np.flatnonzero(np.diff(at) > LENGTH) + 1
            first, last = at[np.append(0, split)], at[np.append(split - 1, len(at) - 1)] + LENGTH
            edges = zip(np.append(0, last).tolist(), np.append(first, len(data)).tolist())
            out.append({"content": b"".join(data[a:b] for a, b in edges), "n_removed": int((last - first).sum()), "n_spans": len(first)})
        return pa.array(out, pa.struct([("content", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    joined = rows.join(spans.withColumnRenamed("key", "of"), F.col("key").eqNullSafe(F.col("of")), "left")
    done = joined.select(F.col("key").alias(key), F.octet_length("data").cast("long").alias("n_bytes"), cut("data", "starts").alias("cut"))
    return done.select(key, "cut.content", "n_bytes", "cut.n_removed", "cut.n_spans")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove from all documents the strings of 200 bytes that occur more than once."""
    kept = remove_repeats(read_input(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))
