import hashlib
import random
import re

import pytest

from parcelhouse.llm import passages as P


def brute(docs):
    words = [(k, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in docs]
    first = {}
    for k, w in words:
        for p in range(len(w) - 49 if k is not None else 0):
            window = tuple(w[p : p + 50])
            first[window] = min(k, first.get(window, k))
    out = []
    for k, w in words:
        gone = [False] * len(w)
        for p in range(len(w) - 49 if k is not None else 0):
            if first[tuple(w[p : p + 50])] < k:
                gone[p : p + 50] = [True] * 50
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        out.append((str(k), len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize(("size", "piece"), [(P.SLICE, P.PIECE), (90, 300)])
def test_equals_brute_force(spark, make, tmp_path, monkeypatch, size, piece):
    monkeypatch.setattr(P, "SLICE", size)
    monkeypatch.setattr(P, "PIECE", piece)
    rng = random.Random(size)
    some = lambda n, of=2000: [f"w{rng.randrange(of)}é" for _ in range(n)]
    shared = [some(n) for n in (49, 50, 51, 60, 75, 101, 130, 400)]
    docs = []
    for i in range(150):
        parts = [some(rng.randint(0, 80)) for _ in range(rng.randint(0, 3))] + rng.sample(shared, rng.randint(0, 3))
        if rng.random() < 0.5:
            text = rng.choice(shared)
            cut = rng.randrange(len(text))
            parts += [text[:cut] + some(rng.randint(0, 2)) + text[cut:], text[rng.randint(0, 20) :]]
        rng.shuffle(parts)
        docs.append((i, rng.choice([" ", "\n", " \t "]).join(w for p in parts for w in p)))
    docs += [(500, None), (501, ""), (502, "x " * 49), (503, "y " * 50), (504, "y " * 51), (505, " ".join(some(400, 2))), (506, docs[7][1]), (507, docs[60][1])]
    docs += [(507, docs[3][1]), (508, docs[4][1]), (508, docs[4][1]), (None, docs[3][1]), (None, None), (-5, " ".join(shared[5]))]
    make(docs, "doc_id long, text string").selectExpr("*", "1 as text_id", "2 as key").write.parquet(f"{tmp_path}/documents.parquet")
    out = P.document_passages(spark, str(tmp_path)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in out) == brute(docs)


def test_slices_hold_every_window_once(monkeypatch):
    words = P.word_hashes(" ".join(map(str, range(1000))))
    monkeypatch.setattr(P, "SLICE", 90)
    covered = [at for b in P.blocks_of(words) for f, l in zip(b.first, b.last) for at in range(f, l + 1)]
    assert covered == list(range(951))


def test_empty(make):
    assert P.remove_passages(make([], "doc_id long, text string")).collect() == []
