"""Web archives: pages written as WARC 1.1 records and read back in bounded pieces.

A payload longer than a chunk becomes a record and its continuation records, so writing
and reading never hold a whole record.  Spark's own text source writes and reads the
files, with CR LF between rows, so archives may lie in any store that Spark reaches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.llm.scratch import Scratch
from parcelhouse.session import run_time
from parcelhouse.sources.tables import read_input

CHUNK_BYTES = 1 << 20
MIN_REVISIT_BYTES = 1000
CRLF = "\r\n"

CHUNKS = "record string, chunk long, data binary, bytes long, digest string, last boolean, type string, refers_to string"


def mark_revisits(pages: DataFrame, key: str, payload: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Columns key, url, payload (binary), digest, and refers_to for revisits.

    Of rows with equal payloads of at least ``min_bytes``, the one with the largest key
    is the response that the others refer to.  Rows of that same key are all responses,
    and so are rows whose payload no row with a key holds.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col("url").cast("string").alias("url"), body.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    long = F.octet_length("payload") >= min_bytes
    copied = rows.where(long).groupBy("digest").agg(F.count("*").alias("n"), F.max("key").alias("original")).where("n > 1")
    marked = rows.join(copied.drop("n"), "digest", "left")
    return marked.select("key", "url", "payload", "digest", F.when(~F.col("key").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))


def _urn(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.url_encode(key.cast("string")), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)), F.lit(""))


def write_warc(records: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write the rows of :func:`mark_revisits` as gzip files of WARC records below ``path``.

    A revisit keeps only the HTTP header.  All pieces of a record follow one another in
    one file.
    """
    size = F.octet_length("payload").cast("long")
    revisit = F.col("refers_to").isNotNull()
    chunks = F.when(revisit, F.lit(1)).otherwise(F.greatest(F.ceil(size / chunk_bytes), F.lit(1)))
    rows = records.select("*", chunks.alias("chunks"), F.explode(F.sequence(F.lit(1), chunks.cast("int"))).alias("chunk"))
    first, last = F.col("chunk") == 1, F.col("chunk") == F.col("chunks")
    split = F.col("chunks") > 1
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), size.cast("string"), F.lit(CRLF * 2))
    http = F.when(first, http).otherwise("")
    data = F.when(revisit, F.lit(b"")).otherwise(F.substring("payload", (F.col("chunk") - 1) * chunk_bytes + 1, F.lit(chunk_bytes)))
    record_id = F.when(first, _urn(F.coalesce(F.col("key").cast("string"), F.lit("")))).otherwise(
        F.concat(F.lit("<urn:segment:"), F.url_encode(F.coalesce(F.col("key").cast("string"), F.lit(""))), F.lit(":"), F.col("chunk"), F.lit(">"))
    )
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", record_id),
        _field("WARC-Date", F.lit(run_time().strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("WARC-Refers-To", _urn(F.col("refers_to"))),
        _field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("WARC-Segment-Number", F.when(split, F.col("chunk"))),
        _field("WARC-Segment-Origin-ID", F.when(~first, _urn(F.coalesce(F.col("key").cast("string"), F.lit(""))))),
        _field("WARC-Segment-Total-Length", F.when(split & last, size)),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.octet_length(http) + F.octet_length(data)),
        F.lit(CRLF),
        http,
    )
    row = F.concat(header.cast("binary"), data, F.lit(CRLF.encode()))
    rows.select(row.cast("string")).write.option("lineSep", CRLF).option("compression", "gzip").text(path)


def _header(lines: Iterator[bytes]) -> dict[str, str]:
    fields = {}
    for line in lines:
        if not line:
            break
        name, _, value = line.partition(b":")
        fields[name.strip().lower().decode()] = value.strip().decode()
    return fields


def _block(lines: Iterator[bytes], size: int) -> Iterator[bytes]:
    """The ``size`` bytes of a record's block, line by line."""
    while size > 0:
        line = next(lines)
        piece = line if len(line) >= size else line + b"\r\n"
        size -= len(piece)
        yield piece


def parse_chunks(lines: Iterable[bytes]) -> Iterator[tuple]:
    """Chunk rows of the records in ``lines``, an archive split at CR LF.

    ``bytes`` and ``digest`` (SHA-1) cover the payload up to and with the chunk.  Those
    of a revisit are the ones that its header states for the payload it repeats.
    """
    lines = iter(lines)
    record = origin = refers_to = None
    sha, done, chunk = hashlib.sha1(), 0, 0
    for line in lines:
        if not line:
            continue
        fields = _header(lines)
        kind = fields["warc-type"]
        size = int(fields["content-length"])
        if kind not in ("response", "revisit", "continuation"):
            for _ in _block(lines, size):
                pass
            continue
        if kind != "continuation":
            record, origin = unquote_plus(fields["warc-record-id"][len("<urn:page:") : -1]), kind
            refers_to = fields.get("warc-refers-to")
            refers_to = unquote_plus(refers_to[len("<urn:page:") : -1]) if refers_to else None
            sha, done, chunk = hashlib.sha1(), 0, 0
            inner = [next(lines)]
            while inner[-1]:
                inner.append(next(lines))
            size -= sum(len(x) + 2 for x in inner)
            http = _header(iter(inner[1:]))
        data = b"".join(_block(lines, size))
        sha.update(data)
        done += len(data)
        chunk += 1
        last = "warc-segment-number" not in fields or "warc-segment-total-length" in fields
        if origin == "revisit":
            yield record, chunk, data, int(http["content-length"]), fields["warc-payload-digest"][5:], last, origin, refers_to
        else:
            yield record, chunk, data, done, sha.hexdigest(), last, origin, refers_to
            if last and sha.hexdigest() != fields["warc-payload-digest"][5:]:
                raise ValueError(f"the payload of record {record} does not match its digest")


def read_warc(spark: SparkSession, path: str, data: bool = True) -> DataFrame:
    """The records below ``path`` as rows of record id and chunk number.

    Without ``data`` only the running sizes and digests are returned.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch.column(0).to_pylist())
        rows, held = [], 0
        for row in parse_chunks(lines):
            held += len(row[2])
            rows.append(row if data else (*row[:2], None, *row[3:]))
            if len(rows) == 1000 or data and held > 16 * CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(n, kinds[k]) for n, k in (c.split() for c in CHUNKS.split(", "))])
    names = schema.names
    lines = spark.read.option("lineSep", CRLF).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parse, CHUNKS)


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and report, per page, what reading the archives back gives."""
    pages = read_input(spark, base_dir, "pages")
    path = Scratch(spark, "warc").path("pages")
    write_warc(mark_revisits(pages, "page_id", "html"), path)
    kind = pages.schema["page_id"].dataType
    key = lambda c: F.when(F.col(c) != "", F.col(c)).cast(kind)
    return read_warc(spark, path, data=False).where("last").select(
        key("record").alias("page_id"),
        F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        key("refers_to").alias("refers_to"),
    )
