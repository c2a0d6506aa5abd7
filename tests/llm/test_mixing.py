from collections import Counter

from parcelhouse.llm import mixing as M
from parcelhouse.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, source string, lang string"


def test_raking_meets_all_margins(spark, make):
    cells = make([(s, k, 100.0 * (s + 1) * (k + 2)) for s in range(4) for k in range(3)] + [(None, 0, 900.0)], "s int, k int, tokens double")
    targets = {"s": make([(0, 0.1), (1, 0.2), (2, 0.3), (3, 0.3), (None, 0.1)], "s int, share double"), "k": make([(0, 0.3), (1, 0.3), (2, 0.4)], "k int, share double")}
    out = M.rake(cells, targets, 0.5, Scratch(spark, "t")).collect()
    total = sum(r.tokens for r in out) * 0.5
    for margin, target in targets.items():
        got = Counter()
        for r in out:
            assert 0 < r.fitted <= r.tokens
            got[r[margin]] += r.fitted / total
        assert all(abs(got[r[0]] - r.share) < 0.01 for r in target.collect())


def test_targets_that_no_cells_can_meet_end_the_rounds(spark, make):
    """Half of the tokens should be of s = 1, and nine tenths of k = 0, which s = 1 lacks."""
    cells = make([(0, 0, 500.0), (0, 1, 500.0), (1, 1, 1000.0)], "s int, k int, tokens double")
    targets = {"s": make([(0, 0.5), (1, 0.5)], "s int, share double"), "k": make([(0, 0.9), (1, 0.1)], "k int, share double")}
    out = {(r.s, r.k): r.fitted for r in M.rake(cells, targets, 0.5, Scratch(spark, "t")).collect()}
    assert out[0, 0] == 500 and abs(sum(out.values()) - 1000) < 1


def test_documents_follow_the_targets(make):
    rows = [(i, f"word{i} " * 60, "hot" if i % 3 else f"s{i % 5}", None if i % 7 else "en") for i in range(6000)]
    mixed = M.mix_documents(make(rows, SCHEMA))
    out = mixed.collect()
    assert mixed.columns == ["doc_id", "text", "source", "lang", "mix"] and len(out) == 6000
    kept = [r for r in out if r.mix.kept]
    assert abs(len(kept) / 6000 - 0.8) < 0.03
    share = lambda rows: sum(r.source == "hot" for r in rows) / len(rows)
    assert share(kept) < share(out) - 0.03
    assert sorted(r.doc_id for r in mixed.where("mix.kept").collect()) == sorted(r.doc_id for r in kept)


def test_topics_short_of_their_target_leave_the_kept_share_whole(make):
    texts = ["word " * 300, "word " * 300, "a short note", "12 | 34 ; " * 40]
    rows = [(i, texts[i % 4], f"s{i % 3}", "en" if i % 5 else "de") for i in range(1200)]
    out = M.mix_documents(make(rows, SCHEMA)).collect()
    assert {r.mix.topic for r in out} == {"prose", "notes", "records"}
    kept = sum(r.mix.tokens * r.mix.probability for r in out) / sum(r.mix.tokens for r in out)
    assert abs(kept - 0.8) < 0.001


def test_values_without_a_target_are_not_kept(make):
    docs = make([(i, "word " * 60, "ab"[i % 2], "en") for i in range(40)], SCHEMA)
    targets = {"source": make([("a", 1.0)], "source string, share double")}
    out = M.mix_documents(docs, targets=targets, keep_share=0.5).collect()
    assert len(out) == 40
    assert all(r.mix.kept == (r.source == "a") and r.mix.probability == (r.source == "a") for r in out)


def test_odd_rows(make):
    rows = [(1, None, None, None), (1, "", "a", "en"), (None, "1 2 3 | 4 " * 40, "", ""), (2, "x" * 5000, "a", "en")]
    docs = make([(*r, "m") for r in rows], SCHEMA + ", mix string")
    out = M.mix_documents(docs, keep_share=1.0).collect()
    assert len(out) == 4 and all(0 < r.mix.probability <= 1 for r in out)
    assert M.mix_documents(docs.limit(0)).collect() == []
