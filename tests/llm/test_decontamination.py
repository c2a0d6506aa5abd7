import hashlib
import random

from parcelhouse.llm import decontamination as D


def brute(text, items, window=10):
    """Hit word positions and item ids by comparing every window with every position."""
    words, hit, found = D.words_of(text), set(), set()
    for name, item in items:
        seq = D.words_of(item)
        size = min(window, len(seq))
        for i in range(len(seq) - size + 1) if size else ():
            for j in range(len(words) - size + 1):
                if words[j : j + size] == seq[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(name)
    return hit, found


def test_automaton_equals_brute_force():
    rng = random.Random(4)
    for round_ in range(150):
        letters = "abc"[: rng.choice([1, 2, 3])]
        line = lambda n: " ".join(rng.choice(letters) for _ in range(n))
        items = [(str(k), line(rng.randint(0, 14))) for k in range(rng.randint(0, 5))]
        automaton = D.WindowAutomaton(items, 4)
        text = line(rng.randint(0, 40)) + " zz " + line(9)
        runs, found = automaton.scan(D.words_of(text))
        hit = {i for a, b in runs for i in range(a, b)}
        assert (hit, {automaton.names[i] for i in found}) == brute(text, items, 4), (items, text)
        assert all(a[1] < b[0] for a, b in zip(runs, runs[1:]))


def test_documents(spark, make, tmp_path):
    passage = "One two THREE, four five six seven eight nine ten eleven"
    items = [("b", passage), ("a", passage + " twelve"), ("c", "Ünique"), ("n", None), (None, "zz yy"), ("e", "")]
    docs = [
        (1, f"Start here. {passage}! Then much more text follows, and it is longer than what came before it in here", 0),
        (2, passage, 1),
        (3, None, None),
        (4, "", 3),
        (5, "an ünique word; Ünique differs", 4),
        (6, "zz yy and some other words that are fine", 5),
        (6, "all clean", 6),
    ]
    docs = make(docs, "doc_id long, text string, hits long")
    make(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {(r.doc_id, r.n_words): r for r in D.document_contamination(spark, str(tmp_path)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (got[2, 11].n_hit, got[2, 11].n_items, got[2, 11].items_sha256) == (11, 2, digest("a,b"))
    assert (got[3, 0].n_hit, got[3, 0].contaminated, got[3, 0].items_sha256) == (0, False, digest(""))
    assert got[5, 5].n_items == 1 and got[5, 5].n_hit == 1
    assert got[6, 9].contaminated and got[6, 9].n_items == 0
    clean = {r.hits: r.text for r in D.decontaminate(docs, make(items, "item_id string, text string")).collect()}
    assert 1 not in clean and clean[None] is None and clean[6] == "all clean"
    assert clean[0].startswith("Start here. ! Then much")


def test_blocks_give_the_same_result(make):
    items = make([(str(i), f"w{i} w{i + 1} w{i + 2}") for i in range(30)], "item_id string, text string")
    docs = make([(1, " ".join(f"w{i}" for i in range(12))), (2, "w3 w5")], "doc_id long, text string")
    one = D.find_benchmark_words(docs, items, window=3).collect()
    assert sorted(one) == sorted(D.find_benchmark_words(docs, items, window=3, block_bytes=100).collect())


def test_empty_tables(make):
    docs, items = make([], "doc_id long, text string"), make([], "item_id string, text string")
    assert D.decontaminate(docs, items).collect() == []
    assert D.decontaminate(make([(1, "a b")], "doc_id long, text string"), items).count() == 1
