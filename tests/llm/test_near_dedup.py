import random

import numpy as np

from parcelhouse.llm import near_dedup as N


def shingles(text, size):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(1, len(words))))}


def brute(docs, size, percent):
    sets = {i: shingles(t, size) for i, t in docs}
    root = {i: i for i in sets}
    find = lambda i: i if root[i] == i else find(root[i])
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def family(rng, words, copies, edits):
    base = [rng.choice(words) for _ in range(rng.choice([2, 5, 12, 60, 200]))]
    for _ in range(copies):
        copy = list(base)
        for _ in range(rng.randint(0, edits)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        yield " ".join(copy)


def test_equals_brute_force(make):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdéf") for _ in range(5)) for _ in range(4000)]
    texts = [t for _ in range(60) for t in family(rng, words, rng.randint(1, 9), 3)]
    texts += [None, "", " \t\n", "one", "ONE", "one two", "One two", "x " * 5000, "x " * 4000]
    docs = list(enumerate(texts))
    for size, percent in ((3, 85), (5, 80)):
        out = N.group_documents(make(docs, "doc_id long, text string"), size=size, percent=percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in out} == brute(docs, size, percent)


def test_pairs_within_a_family_that_shares_a_template(make):
    rng = random.Random(3)
    words = lambda n: [f"{rng.randrange(10**9)}" for _ in range(n)]
    template, docs = words(900), []
    for pair in range(150):
        # 0.818 to the others, 0.852 to each other.
        both = words(20)
        docs += [(2 * pair + i, " ".join(template + both + words(80))) for i in range(2)]
    out = N.group_documents(make(docs, "doc_id long, text string"), size=1, percent=85).collect()
    assert {r.doc_id: r.component_id for r in out} == {i: i - i % 2 for i in range(300)}


def test_signature_estimates_similarity():
    rng = np.random.default_rng(5)
    a = rng.integers(0, 2**63, 900).astype(np.uint64)
    for same in (300, 40, 5):
        left, right = a[: 2 * same], np.concatenate([a[:same], a[2 * same : 3 * same]])
        agree = np.mean([(N.signature(left + np.uint64(s), 256) == N.signature(right + np.uint64(s), 256)).mean() for s in range(60)])
        assert abs(agree - 1 / 3) < 0.06


def test_one_document_of_each_group_stays(make):
    text = "one two three four five six seven eight nine ten"
    rows = [(3, text, "a"), (2, text, "b"), (5, "other words here", "c"), (5, "other words here", "c"), (None, text, "d"), (7, None, None), (8, "", None)]
    docs = make(rows, "doc_id long, text string, key string")
    kept = N.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.key or "") for r in kept.collect()) == [(0, "d"), (2, "b"), (5, "c"), (7, ""), (8, "")]
    assert N.drop_near_duplicates(docs.limit(0)).collect() == []


def test_bitmap_never_misses_a_key(make):
    keys = make([(i * i,) for i in range(3000)], "key long")
    every = make([(i,) for i in range(20_000)], "key long")
    found = {r.key for r in every.where(N.possible_members(keys, 1 << 20)(every.key)).collect()}
    squares = {i * i for i in range(142)}
    assert squares <= found and len(found) < 400
    assert every.where(N.possible_members(keys.limit(0), 1 << 20)(every.key)).count() == 0
