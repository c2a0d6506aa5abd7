"""Removal of passages that an earlier document holds already.

Documents are parsed into factors relative to all documents before them.  The reference is
an index of blocks: stretches of words between cuts that depend on the words alone, so that
equal passages are cut alike wherever they stand.  Reading a document from the left, a
factor grows for as long as the next block is in the index under a smaller key.  Blocks
overlap by all but one word of a window, so every factor is a duplicate passage.  At the
boundaries of factors, where a block is new but its centre is not, windows are looked up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from parcelhouse.llm.near_dedup import possible_members
from parcelhouse.llm.scratch import Scratch
from parcelhouse.llm.words import hash_words, mix
from parcelhouse.sources.tables import read_input

WINDOW = 50
CENTRE = 10
SLICE = 1 << 18
PIECE = 1 << 20

_BASE = 0x9E3779B97F4A7C15


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text in pieces of bounded size, cut at white space where there is any."""
    start = 0
    while len(text) - start > PIECE:
        part = text[start : start + PIECE]
        end = start + max(part.rfind(b" "), part.rfind(b"\n"))
        if end <= start:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word; words are separated by ASCII white space."""
    return np.concatenate([hash_words(piece.split()) for piece in _pieces((text or "").encode())])


def _powers(base: int) -> np.ndarray:
    out = np.full(SLICE + 2 * WINDOW, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _hashed(words: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the stretches of words from ``first`` up to ``last``."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _POWER[: len(words)], dtype=np.uint64)])
    return mix((sums[last] - sums[first]) * _INVERSE[first] + (last - first).astype(np.uint64))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest value in each stretch of ``width`` values, the first of equal ones."""
    order = values >> np.uint64(20) << np.uint64(20) | np.arange(len(values), dtype=np.uint64)
    blocks = np.pad(order, (0, -len(order) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & np.uint64((1 << 20) - 1)).astype(np.int64)


class Blocks(NamedTuple):
    """The blocks of a document, or of a slice of a long one.

    A block holds the windows that start at ``first`` to ``last`` and share their centre, the
    stretch of words with the smallest hash in each of them.  Its hashes of 64 bits for the
    centre and for all words tell blocks apart together.
    """

    centre: np.ndarray
    content: np.ndarray
    first: np.ndarray
    last: np.ndarray


def blocks_of(words: np.ndarray) -> Iterator[Blocks]:
    """All blocks of a document; each of its windows lies in one."""
    for start in range(0, len(words) - WINDOW + 1, SLICE):
        part = words[start : start + SLICE + WINDOW - 1]
        at = np.arange(len(part) - CENTRE + 1)
        centres = _hashed(part, at, at + CENTRE)
        chosen = _smallest(mix(centres), WINDOW - CENTRE + 1)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(chosen)) - 1
        yield Blocks(centres[chosen[first]], _hashed(part, first, last + WINDOW), first + start, last + start)


def _table(batch: pa.RecordBatch, rows: list[int], found: list[tuple], names: list[str]) -> pa.RecordBatch:
    """The first two columns of the rows that ``found`` belongs to, and its arrays as longs."""
    of = pa.array(np.repeat(rows, [len(f[0]) for f in found]))
    longs = [pa.array(np.concatenate(c).view(np.int64)) for c in zip(*found)]
    return pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(1).take(of), *longs], ["key", "text_id", *names])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of texts."""
    for batch in batches:
        found = [(row, blocks) for row, text in enumerate(batch.column(2).to_pylist()) for blocks in blocks_of(word_hashes(text))]
        if found:
            yield _table(batch, *map(list, zip(*found)), ["centre", "content", "first", "last"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the given blocks of texts: the block's centre, the window's hash and start."""
    for batch in batches:
        rows, found = [], []
        for row, (text, blocks) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
            words = word_hashes(text)
            for block in blocks:
                part = words[block["first"] : block["last"] + WINDOW]
                at = np.arange(len(part) - WINDOW + 1)
                rows.append(row)
                found.append((np.full(len(at), block["centre"]), _hashed(part, at, at + WINDOW), at + block["first"]))
        if found:
            yield _table(batch, rows, found, ["centre", "content", "first"])


def _earlier(places: DataFrame) -> DataFrame:
    """Of content (centre, content, key and others), what a smaller key holds too."""
    owners = places.groupBy("centre", "content").agg(F.min("key").alias("owner"), F.max("key").alias("newest")).where("owner < newest")
    return places.join(owners.drop("newest"), ["centre", "content"]).where("owner < key")


def duplicate_factors(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Per document (key, text_id, text), the starts of duplicate windows as ranges first to last."""
    kinds = {c: docs.schema[c].dataType.simpleString() for c in ("key", "text_id")}
    head = ", ".join(f"{c} {k}" for c, k in kinds.items())
    texts = docs.where("key is not null").select("key", "text_id", "text")
    placed = scratch.keep(texts.mapInArrow(_parse, f"{head}, centre long, content long, first long, last long"), "placed")
    index = placed.groupBy("centre", "content").agg(F.min("key").alias("owner"), F.max("key").alias("newest"))
    index = scratch.keep(index, "index")
    # Blocks around one centre that differ may still share windows.
    mixed = index.groupBy("centre").agg(F.min("owner").alias("oldest"), F.max("newest").alias("latest"), F.count("*").alias("n"))
    mixed = mixed.where("n > 1 and oldest < latest").select("centre", F.lit(True).alias("mixed"))
    index = index.join(mixed, "centre", "left").where("mixed or owner < newest").drop("newest")
    index = scratch.keep(index, "repeated")
    met = placed.where(possible_members(index.select("content"))(F.col("content"))).join(index, ["centre", "content"])
    met = scratch.keep(met.where("mixed or owner < key"), "met")
    scratch.drop("placed", "index", "repeated")
    known = met.where("owner < key").select("key", "text_id", "first", "last")
    unsettled = met.where("owner = key").groupBy("key", "text_id").agg(F.collect_list(F.struct("centre", "first", "last")).alias("blocks"))
    unsettled = scratch.keep(unsettled, "unsettled")
    likely = texts.where(possible_members(unsettled.select("text_id"))(F.col("text_id")))
    rows = likely.join(unsettled, ["key", "text_id"]).select("key", "text_id", "text", "blocks")
    windows = scratch.keep(rows.mapInArrow(_windows, f"{head}, centre long, content long, first long"), "windows")
    factors = known.union(_earlier(windows).select("key", "text_id", "first", F.col("first").alias("last")))
    factors = factors.groupBy("key", "text_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    factors = scratch.keep(factors, "factors")
    scratch.drop("met", "unsettled", "windows")
    return factors


def _kept(text: bytes, gone: np.ndarray | None) -> tuple[str, int]:
    """The words that stay, joined by one space, and how many words there were."""
    count, kept = 0, []
    for piece in _pieces(text):
        words = piece.split()
        if gone is None:
            kept.append(b" ".join(words))
        else:
            stay = ~gone[count : count + len(words)]
            kept.append(b" ".join([w for w, s in zip(words, stay.tolist()) if s]))
        count += len(words)
    return b" ".join(filter(None, kept)).decode(), count


CUT = StructType().add("text", StringType()).add("n_words", LongType()).add("n_removed", LongType())


@F.arrow_udf(CUT)
def cut_factors(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Each text without the words of its duplicate factors.

    Ranges that meet or overlap are one factor, as reading from the left would find it.
    """
    out = []
    for text, own in zip(texts, ranges):
        data, gone = (text.as_py() or "").encode(), None
        if own.is_valid:
            first, last = (own.values.field(k).to_numpy() for k in (0, 1))
            edges = np.zeros(int(last.max()) + WINDOW + 1, np.int64)
            np.add.at(edges, first, 1)
            np.add.at(edges, last + WINDOW, -1)
            gone = np.cumsum(edges) > 0
            gone = np.concatenate([gone, np.zeros(max(0, len(data) // 2 + 1 - len(gone)), bool)])
        kept, count = _kept(data, gone)
        out.append({"text": kept, "n_words": count, "n_removed": 0 if gone is None else int(gone.sum())})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))


def remove_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key``, text (the words that stay, joined by one space), n_words and n_removed.

    Every word goes that lies in a window of 50 words which also occurs in a document with a
    smaller key; windows are judged on the input.  Null texts have no words.  Rows that share
    a key are one document and lend nothing to each other; rows without a key stay whole and
    lend nothing.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_id"), F.col(text).alias("text"))
    joined = rows.join(duplicate_factors(rows, scratch), ["key", "text_id"], "left")
    done = joined.select(F.col("key").alias(key), cut_factors("text", "ranges").alias("cut"))
    return done.select(key, "cut.text", "cut.n_words", "cut.n_removed")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove from all documents the passages that an earlier one holds."""
    kept = remove_passages(read_input(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
