import hashlib
from collections import defaultdict

from parcelhouse.llm import line_dedup as L


def key_of(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(L.SPACE))


def brute(docs):
    held = defaultdict(set)
    for i, t in docs:
        for line in (t or "").split("\n"):
            held[key_of(line)].add(i)
    out = {}
    for i, t in docs:
        lines = (t or "").split("\n")
        stay = [x for x in lines if len(key_of(x)) < 20 or len(held[key_of(x)]) < 3 or i == max(held[key_of(x)])]
        out[i] = (len(lines), len(lines) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest())
    return out


def test_equals_brute_force(spark, make, tmp_path):
    note = "All rights reserved to the ÄUTHORS"
    docs = [(i, f"Own line number {i} of this text\n  {note.upper() if i % 2 else note}\x0b\nshort\n\n" * (1 + i % 3)) for i in range(40)]
    docs += [(100, None), (101, ""), (102, "\n\n"), (103, "x" * 20), (104, "x" * 20), (105, " " + "x" * 20), (106, note.replace("Ä", "ä"))]
    docs += [(200, "y" * 19), (201, "y" * 19), (202, "y" * 19), (203, "ß" * 20), (204, "ß" * 20), (205, "ß" * 20 + "\r")]
    make(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in L.document_lines(spark, str(tmp_path)).collect()}
    assert got == brute(docs)


def test_odd_rows(make):
    line = "a line that is long enough"
    docs = make([(None, line, 1), (1, line, 2), (2, line, 3), (2, line, 4)], "doc_id long, text string, drop int")
    out = sorted((r.doc_id or 0, r.text, r.n_dropped) for r in L.drop_shared_lines(docs).collect())
    assert out == [(0, "", 1), (1, "", 1), (2, line, 0), (2, line, 0)]
    assert L.drop_shared_lines(docs.limit(0)).collect() == []
