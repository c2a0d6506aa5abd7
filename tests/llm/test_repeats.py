import hashlib
import random
from collections import Counter

import pytest

from parcelhouse.llm import repeats as R


def brute(docs):
    texts = {i: (t or "").encode() for i, t in docs}
    count = Counter(t[p : p + 200] for t in texts.values() for p in range(len(t) - 199))
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for p in range(len(t) - 199):
            if count[t[p : p + 200]] > 1:
                gone[p : p + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("size", [R.SLICE, 700])
def test_equals_brute_force(spark, make, tmp_path, monkeypatch, size):
    rng = random.Random(size)
    letters = lambda n, of="abcdefghijklmnopqrstuvwxyzé ": "".join(rng.choice(of) for _ in range(n))
    shared = [letters(n) for n in (199, 200, 201, 230, 290, 301, 450, 1500)]
    docs = []
    for i in range(120):
        parts = [letters(rng.randint(0, 400)) for _ in range(rng.randint(0, 3))] + rng.sample(shared, rng.randint(0, 3))
        if rng.random() < 0.5:
            text = rng.choice(shared)
            cut = rng.randrange(len(text))
            parts += [text[:cut] + letters(rng.randint(0, 2)) + text[cut:], text[rng.randint(0, 40) :]]
        rng.shuffle(parts)
        docs.append((i, "".join(parts)))
    docs += [(500, None), (501, ""), (502, "x" * 199), (503, "y" * 200), (504, "z" * 201), (505, letters(250, "ab") * 3), (506, docs[7][1])]
    make(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(R, "SLICE", size)
    out = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in R.document_repeats(spark, str(tmp_path)).collect()}
    assert out == brute(docs)


def test_slices_hold_every_string_once(monkeypatch):
    text = random.Random(1).randbytes(3000)
    whole = next(R.strings_of(text)).hashes
    monkeypatch.setattr(R, "SLICE", 700)
    assert [h for part in R.strings_of(text) for h in part.hashes.tolist()] == whole.tolist()


def test_empty(make):
    assert R.remove_repeats(make([], "doc_id long, text string")).collect() == []
