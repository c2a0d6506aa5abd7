import hashlib
import random

import pytest
from pyspark.sql import functions as F

from parcelhouse.llm import manifest as M

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    texts = [None if v is None else str(v) for v in row]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def climb(leaves):
    """The root of a list of digests, and the siblings of each leaf on the way up."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, p in enumerate(at):
            first = p // 8 * 8
            proofs[i] += [d for j, d in enumerate(level[first : first + 8], first) if j != p]
            at[i] = p // 8
        level = [digest(*level[i : i + 8]) for i in range(0, len(level), 8)]
    return level[0], proofs


def brute(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    out, subroots = [], []
    for name in names:
        own = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subroot, proofs = climb([leaf(r) for r in own])
        subroots.append(subroot)
        out.append([(r[0], leaf(r), subroot, p) for r, p in zip(own, proofs)])
    root, tops = climb(subroots)
    return sorted((str(k), d, s, root, digest(*p, *top)) for own, top in zip(out, tops) for k, d, s, p in own)


@pytest.mark.parametrize("levels", [4, 1])
def test_equals_brute_force(make, monkeypatch, levels):
    monkeypatch.setattr(M, "LEVELS", levels)
    monkeypatch.setattr(M, "BLOCK", 8**levels)
    rng = random.Random(levels)
    rows = [(i, rng.choice(["web", None]), rng.choice(["en", "en", "de", "é", "", None]), i % 7, "Ab é" * (i % 5)) for i in range(300)]
    rows += [(1000, None, "lone", None, None), (1001, "s", "few", 1, ""), (1002, "s", "few", 1, "x")]
    rows += [rows[5], rows[5], (None, None, None, None, None), (None, "a", "en", 1, "a"), (7, "other", rows[7][2], 1, "same key")]
    rows += [(2000 + i, "s", f"rare{i}", 1, "x") for i in range(9)]
    proved = M.prove_rows(make(rows, SCHEMA).withColumn("proof", F.lit("clash")).withColumn("tree", F.lit(1)))
    out = proved.withColumn("sha", M.proof_digest(F.col("proof"))).withColumn("fold", M.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.sha) for r in out) == brute(rows)
    assert all(r.fold == r.root == out[0].root and r.received == r.leaf for r in out)


def test_damaged_rows_do_not_fold_to_the_root(make):
    rows = [(i, "s", "en", 1, f"Text {i}") for i in range(20)]
    changed = F.when(F.col("doc_id") == 3, F.lit("text 3")).otherwise(F.col("text"))
    received = M.leaf_digest(*[F.col(c) for c in M.FIELDS[:4]], changed)
    out = M.prove_rows(make(rows, SCHEMA), received=received).withColumn("good", M.fold_proof(F.col("received"), F.col("proof")) == F.col("root"))
    assert {r.doc_id for r in out.collect() if not r.good} == {3}


def test_one_row_and_none(make):
    rows = [(1, "s", "en", 1, "x")]
    only = M.prove_rows(make(rows, SCHEMA)).first()
    assert only.root == only.subroot == only.leaf and only.proof == []
    assert M.prove_rows(make([], SCHEMA)).collect() == []
