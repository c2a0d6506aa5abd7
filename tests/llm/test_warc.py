import gzip
import hashlib
from pathlib import Path

from parcelhouse.llm import warc as W

PAYLOADS = [
    None,
    "",
    "\r\n",
    "a\r",
    "a\r\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
    "ü" * 499,
    "é" * 600,
    "x\r\n" * 5000,
]


def test_round_trip_in_chunks(spark, make, tmp_path):
    pages = make([(i, "http://a b/\n", p) for i, p in enumerate(PAYLOADS)], "page_id long, url string, html string")
    W.write_warc(W.mark_revisits(pages, "page_id", "html"), f"{tmp_path}/w", chunk_bytes=1000)
    rows = W.read_warc(spark, f"{tmp_path}/w").collect()
    assert max(len(r.data) for r in rows) <= 1000
    for i, text in enumerate(PAYLOADS):
        whole = (text or "").encode()
        own = sorted((r for r in rows if r.record == str(i)), key=lambda r: r.chunk)
        assert b"".join(r.data for r in own) == whole
        assert [r.last for r in own] == [False] * (len(own) - 1) + [True]
        for r in own:
            assert r.digest == hashlib.sha1(whole[: r.bytes]).hexdigest()
    raw = b"".join(gzip.decompress(f.read_bytes()) for f in Path(f"{tmp_path}/w").glob("part-*"))
    assert raw.count(b"WARC-Type: continuation\r\n") == 1 + 14


def test_revisits(spark, make, tmp_path):
    long, short = "p" * 1000, "q" * 999
    rows = [(1, None, long), (5, None, long), (3, "u", long), (2, None, short), (4, None, short), (6, None, None), (None, None, long), (5, None, long)]
    make(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    out = W.archive_pages(spark, str(tmp_path)).collect()
    digest = lambda s: hashlib.sha1((s or "").encode()).hexdigest()
    want = [(i, len(h or ""), digest(h), *(("revisit", 5) if h == long and i != 5 else ("response", None))) for i, _, h in rows]
    assert sorted(map(str, map(tuple, out))) == sorted(map(str, want))


def test_empty(spark, make, tmp_path):
    make([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert W.archive_pages(spark, str(tmp_path)).collect() == []
