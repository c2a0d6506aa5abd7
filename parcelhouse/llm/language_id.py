"""Language identification with unigram pieces, summed over all segmentations.

The pieces come from a fixed public vocabulary.  Per language, each piece has a
probability, and a word's probability is the sum over all ways to cut the word into
pieces, which a forward pass computes.  A text scores the product over its words.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelhouse.llm.scratch import small_batches
from parcelhouse.llm.words import remember
from parcelhouse.sources.tables import read_input

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_DOCS = 500
TRAINING_WORDS = 200_000
MAX_LANGUAGES = 500
UNDETERMINED = "und"

MAX_PIECE = 8
MAX_WORD = 24
CACHED_WORDS = 250_000
SCORED_TOGETHER = 5_000
LETTERS_ONLY = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Words in lower case as UTF-8; ASCII other than letters separates them."""
    return text.lower().encode().translate(LETTERS_ONLY).split()


def load_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file that can occur in words, and every single byte."""
    with open(path, "rb") as lines:
        tokens = (base64.b64decode(line.split()[0]) for line in lines)
        words = (t.removeprefix(b" ").lower() for t in tokens)
        found = {w for w in words if 1 < len(w) <= MAX_PIECE and w == w.translate(LETTERS_ONLY)}
    return sorted(found | {bytes([c]) for c in range(256) if LETTERS_ONLY[c] != 32}, key=_packed)


def _packed(piece: bytes) -> int:
    return int.from_bytes(piece, "little")


class PieceModel:
    """Piece probabilities per language."""

    def __init__(self, pieces: list[bytes], languages: list[str]):
        self.languages = languages
        self.keys = np.array([_packed(p) for p in pieces], dtype=np.uint64)
        self.probability = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
        self.probability[-1] = 0

    def _lattice(self, words: list[bytes]) -> Iterator[tuple[int, int, np.ndarray]]:
        """Start, end and piece per word, for every span that is a piece of some word.

        Bytes are packed into integers, so that a span is looked up by its exact value;
        the last row of the probabilities stands for spans that are no piece.
        """
        width = max(map(len, words))
        letters = np.array(words, dtype=f"S{width}").view(np.uint8).reshape(len(words), width).astype(np.uint64)
        for start in range(width):
            span = np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(start + MAX_PIECE, width) + 1):
                span = span | letters[:, end - 1] << np.uint64(8 * (end - 1 - start))
                at = np.minimum(np.searchsorted(self.keys, span), len(self.keys) - 1)
                yield start, end, np.where((self.keys[at] == span) & (letters[:, end - 1] > 0), at, len(self.keys))

    def _forward(self, words: list[bytes]) -> tuple[list, np.ndarray]:
        spans = list(self._lattice(words))
        sums = np.zeros((spans[-1][1] + 1, len(words), len(self.languages)))
        sums[0] = 1
        for start, end, piece in spans:
            sums[end] += sums[start] * self.probability[piece]
        return spans, sums

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word in each language; long words are cut up first."""
        parts = [w[i : i + MAX_WORD] for w in words for i in range(0, len(w), MAX_WORD)]
        starts = np.cumsum([0] + [-(-len(w) // MAX_WORD) for w in words[:-1]])
        size = np.array([len(p) for p in parts])
        out = np.empty((len(parts), len(self.languages)))
        order = np.argsort(size, kind="stable")
        for own in np.array_split(order, len(parts) // SCORED_TOGETHER + 1):
            _, sums = self._forward([parts[i] for i in own])
            out[own] = np.log(sums[size[own], np.arange(len(own))])
        return np.add.reduceat(out, starts, axis=0)

    def fit(self, words: list[bytes], counts: np.ndarray, rounds: int = 4, smoothing: float = 0.05) -> None:
        """Expectation maximisation from the counts of words (rows) per language (columns).

        Long words are cut up first, as they are for scoring.
        """
        rows = np.repeat(np.arange(len(words)), [-(-len(w) // MAX_WORD) for w in words])
        words = [w[i : i + MAX_WORD] for w in words for i in range(0, len(w), MAX_WORD)]
        size = np.array([len(w) for w in words])
        for _ in range(rounds):
            expected = np.full(self.probability.shape, smoothing)
            for own in np.array_split(np.argsort(size, kind="stable"), len(words) // 20_000 + 1):
                spans, ahead = self._forward([words[i] for i in own])
                behind = np.zeros_like(ahead)
                behind[size[own], np.arange(len(own))] = counts[rows[own]] / ahead[size[own], np.arange(len(own))]
                for start, end, piece in reversed(spans):
                    used = self.probability[piece] * behind[end]
                    behind[start] += used
                    for k in range(len(self.languages)):
                        expected[:, k] += np.bincount(piece, used[:, k] * ahead[start, :, k], len(expected))
            expected[-1] = 0
            self.probability = expected / expected.sum(axis=0)


class _WordIds(dict):
    """Numbers words in order of first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class TextScorer:
    """Scores texts with a model, and remembers the scores of words between batches."""

    def __init__(self, model: PieceModel):
        self.model, self.ids = model, _WordIds()
        self.scores = np.empty((0, len(model.languages)))

    def __call__(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability among the languages."""
        names, sure = [], []
        for text in texts:
            words = words_of(text) if text and any(map(str.isalpha, text)) else []
            if not words or not self.model.languages:
                names.append(UNDETERMINED)
                sure.append(0.0)
                continue
            if len(self.ids) > CACHED_WORDS:
                self.ids.clear()
                self.scores = self.scores[:0]
            at = np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))
            names.append(at)
            sure.append(None)
            if len(self.ids) - len(self.scores) > 20_000 or len(self.ids) > CACHED_WORDS:
                self._settle(names, sure)
        self._settle(names, sure)
        return names, sure

    def _settle(self, names: list, sure: list) -> None:
        """Score the new words, then the texts that waited for them."""
        new = list(self.ids)[len(self.scores) :]
        if new:
            self.scores = np.concatenate([self.scores, self.model.word_scores(new)])
        for i in range(len(names) - 1, -1, -1):
            if sure[i] is None:
                total = self.scores[names[i]].sum(axis=0)
                best = int(total.argmax())
                names[i], sure[i] = self.model.languages[best], float(1 / np.exp(total - total[best]).sum())
            elif names[i] != UNDETERMINED:
                break


def fit_languages(
    labelled: DataFrame,
    vocabulary: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    docs: int = TRAINING_DOCS,
    max_words: int = TRAINING_WORDS,
) -> PieceModel:
    """Learn from a sample of about ``docs`` texts per language, chosen by a hash of the key.

    The most frequent ``MAX_LANGUAGES`` labels are learned.  The driver holds at most
    ``max_words`` counted words, the most frequent ones of each language; all languages
    have an equal share, and what one does not need goes to the others.  Rows without
    a text or language are passed over.  ``vocabulary`` is a rank file; by default one in
    the folder that TOKENIZER_DIR names.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna(subset=["text", "lang"])
    share = rows.groupBy("lang").agg((F.lit(float(docs)) / F.count("*")).alias("share")).orderBy("share", "lang").limit(MAX_LANGUAGES)
    sample = rows.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for language, value in zip(*(c.to_pylist() for c in batch.columns)):
                seen.update((language, w) for w in words_of(value))
            columns = [[k[0] for k in seen], [k[1] for k in seen], list(seen.values())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.int64()))], ["lang", "word", "n"])

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = counted.withColumn("place", place).orderBy("place", "lang").limit(max_words).select("lang", "word", "n").toArrow()
    languages, words = (pc.unique(top[c]) for c in ("lang", "word"))
    model = PieceModel(load_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)), sorted(languages.to_pylist()))
    if len(words):
        words = words.take(pc.sort_indices(words))
        counts = np.zeros((len(words), len(languages)))
        column = pc.index_in(top["lang"], value_set=pa.array(model.languages, languages.type))
        counts[pc.index_in(top["word"], value_set=words).to_numpy(), column.to_numpy()] = top["n"].to_numpy()
        model.fit(words.to_pylist(), counts)
    return model


def predictor(shared: Broadcast):
    """A function of texts that gives a struct of lang and score."""
    token = uuid.uuid4().hex

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, sure = remember(token, lambda: TextScorer(shared.value))(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure, pa.float64())], ["lang", "score"])

    return predict


def identify(docs: DataFrame, model: PieceModel, text: str = "text") -> Column:
    """The language of ``text`` as a struct of lang and score (0 to 1).

    A null text, or one without a letter, is undetermined with a score of 0.
    """
    small_batches(docs.sparkSession)
    return predictor(docs.sparkSession.sparkContext.broadcast(model))(docs[text])


def held_out(key: Column) -> Column:
    """Whether a document is kept out of training: one in four, by its key."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of all documents from their texts alone."""
    docs = read_input(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out(docs.doc_id)))
    found = docs.select("doc_id", held_out(docs.doc_id).alias("held_out"), identify(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
