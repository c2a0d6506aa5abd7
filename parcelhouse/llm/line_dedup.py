"""Removal of lines that many documents share, such as menus, notices and licence text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.scratch import Scratch
from parcelhouse.sources.tables import read_input

MIN_CHARS = 20
MIN_DOCUMENTS = 3
SPACE = " \t\n\x0b\x0c\r"


def split_lines(texts: pa.Array) -> pa.Array:
    """The lines of each text; a null or empty text is one empty line."""
    return pc.split_pattern(texts.fill_null(""), "\n")


def line_hashes(lines: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the lines whose key is long enough, and 128-bit hashes of those keys.

    A key is the line without white space at its ends and with A-Z in lower case.
    """
    keys = pc.ascii_lower(pc.ascii_trim(lines, characters=SPACE))
    at = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), min_chars).to_numpy(zero_copy_only=False))
    digests = b"".join(map(xxhash.xxh3_128_digest, keys.take(pa.array(at)).to_pylist()))
    return at, np.frombuffer(digests, dtype=">i8").reshape(-1, 2).astype("i8")


def shared_lines(docs: DataFrame, key: str, text: str, min_chars: int, min_docs: int, scratch: Scratch) -> DataFrame:
    """Per document, the hashes (``drop``) of its lines that must go.

    A line goes when at least ``min_docs`` documents hold it, except from the document
    with the largest key among them.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = split_lines(batch.column(1))
            at, hashes = line_hashes(lines.flatten(), min_chars)
            row = np.searchsorted(lines.offsets.to_numpy() - lines.offsets[0].as_py(), at, side="right") - 1
            once = np.unique(np.column_stack([row, hashes]), axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(once[:, 0])), pa.array(once[:, 1]), pa.array(once[:, 2])], ["key", "h1", "h2"]
            )

    kind = docs.schema[key].dataType.simpleString()
    held = scratch.keep(docs.select(key, text).mapInArrow(hashed, f"key {kind}, h1 long, h2 long"), "lines")
    common = held.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.max("key").alias("keeper")).where(F.col("n") >= min_docs)
    gone = held.join(common, ["h1", "h2"]).where(~F.col("key").eqNullSafe(F.col("keeper")))
    return gone.groupBy("key").agg(F.collect_set(F.struct("h1", "h2")).alias("drop"))


def drop_shared_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCUMENTS
) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    The result has the columns ``key``, ``text`` (the other lines, joined by newlines),
    ``n_lines`` (before dropping) and ``n_dropped``.  Each row counts as a document, so a
    repeated key counts once per row and keeps the line in each row of the largest key.
    Null keys never keep a line that a document with a key holds.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    gone = shared_lines(rows, "key", "text", min_chars, min_docs, scratch)

    @F.arrow_udf("struct<text:string,n_lines:long,n_dropped:long>")
    def strip(texts: pa.Array, drops: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        totals = pc.add(pc.count_substring(texts, "\n").cast("int64"), 1)
        kept, dropped = [], []
        for value, drop in zip(texts.to_pylist(), drops):
            if not drop.is_valid:
                kept.append(value)
                dropped.append(0)
                continue
            lines = split_lines(pa.array([value])).flatten()
            at, hashes = line_hashes(lines, min_chars)
            wanted = {(x["h1"], x["h2"]) for x in drop.as_py()}
            keep = np.ones(len(lines), dtype=bool)
            keep[[p for p, h in zip(at.tolist(), map(tuple, hashes.tolist())) if h in wanted]] = False
            kept.append("\n".join(lines.filter(pa.array(keep)).to_pylist()))
            dropped.append(int((~keep).sum()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), totals, pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    joined = rows.join(gone.withColumnRenamed("key", "of"), F.col("key").eqNullSafe(F.col("of")), "left")
    out = joined.select(F.col("key").alias(key), strip("text", "drop").alias("kept"))
    return out.select(key, F.col("kept.text").alias(text), "kept.n_lines", "kept.n_dropped")


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop, from all documents, lines of 20 characters or more that 3 documents share."""
    kept = drop_shared_lines(read_input(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
