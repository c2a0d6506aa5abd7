import math
import os

import numpy as np

from parcelhouse.llm import language_id as L


def brute(model, word, k):
    """Probability of a word by trying every segmentation."""
    pieces = {int(p): model.probability[i, k] for i, p in enumerate(model.keys)}
    cut = lambda w: 1.0 if not w else sum(pieces.get(L._packed(w[:n]), 0) * cut(w[n:]) for n in range(1, min(8, len(w)) + 1))
    return cut(word)


def small_model():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba", "é".encode(), b"\xc3", b"\xa9"]
    return L.PieceModel(sorted(pieces, key=L._packed), ["x", "y"])


def test_forward_sums_all_segmentations():
    model = small_model()
    words = [b"a", b"abab", b"bbaab", "aéb".encode(), b"ababababab" * 5]
    model.fit(words, np.array([[5, 1], [1, 9], [2, 2], [0, 3], [1, 0]]))
    assert np.allclose(model.probability.sum(axis=0), 1)
    got = model.word_scores(words)
    for i, word in enumerate(words):
        for k in range(2):
            parts = [word[j : j + L.MAX_WORD] for j in range(0, len(word), L.MAX_WORD)]
            assert math.isclose(got[i, k], sum(math.log(brute(model, p, k)) for p in parts), rel_tol=1e-9)


def test_fitting_raises_the_likelihood():
    model, words = small_model(), [b"abab", b"ba", b"aab"]
    counts = np.array([[4.0, 1], [2, 7], [3, 3]])
    before = (model.word_scores(words) * counts).sum()
    model.fit(words, counts, rounds=1, smoothing=1e-9)
    middle = (model.word_scores(words) * counts).sum()
    model.fit(words, counts, rounds=3, smoothing=1e-9)
    assert before < middle < (model.word_scores(words) * counts).sum()


def test_fitting_reads_long_words_to_their_end():
    model = small_model()
    model.fit([b"a" * L.MAX_WORD + b"b" * L.MAX_WORD], np.array([[1.0, 1.0]]))
    b = [int(k) for k in model.keys].index(L._packed(b"b"))
    assert (model.probability[b] > 0.3).all()


def test_every_language_has_its_share_of_the_words(make):
    common = " ".join(f"{a}{b}" for a in "abcdef" for b in "ghijkl")
    rows = [(i, common, "en") for i in range(20)] + [(20 + i, "\u0e01" * (9 + i), "th") for i in range(5)]
    model = L.fit_languages(make(rows, "doc_id long, text string, lang string"), max_words=20)
    assert model.languages == ["en", "th"]


def test_held_out_accuracy(spark, sf001):
    out = L.document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = out.join(docs, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98
    assert out.count() == docs.count()


def test_odd_texts(make, monkeypatch):
    monkeypatch.setattr(L, "CACHED_WORDS", 3)
    rows = [(i, "the quick brown fox", "en") for i in range(9)] + [(20 + i, "der schnelle braune Fuchs ß", "de") for i in range(9)]
    odd = [(50, None, "en"), (51, "", None), (52, "12 !? … ½ ² ①", None), (53, "THE fox " * 50_000, None), (54, "ß" * 5000, None), (55, "the", None)]
    docs = make(rows + odd, "doc_id long, text string, lang string")
    model = L.fit_languages(docs, os.path.join(os.environ["TOKENIZER_DIR"], L.VOCABULARY))
    got = {r.doc_id: r.p for r in docs.select("doc_id", L.identify(docs, model).alias("p")).collect()}
    assert [got[i].lang for i in (0, 20, 50, 51, 52, 53, 54, 55)] == ["en", "de", "und", "und", "und", "en", "de", "en"]
    assert got[50].score == 0 and all(0 <= p.score <= 1 for p in got.values())


def test_no_labels(make):
    docs = make([(1, "some text", None)], "doc_id long, text string, lang string")
    got = docs.select(L.identify(docs, L.fit_languages(docs)).alias("p")).first().p
    assert (got.lang, got.score) == ("und", 0)
