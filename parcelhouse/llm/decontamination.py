"""Removal of benchmark passages from training text.

The words of all benchmark items go into one generalised suffix automaton.  Training
words stream through it, and the automaton tracks the longest run of words that also
occurs in an item; runs that complete a window of an item mark the words they cover.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from parcelhouse.llm.scratch import Scratch, once
from parcelhouse.sources.tables import read_input

WINDOW = 10
BLOCK_BYTES = 8 << 20
MAX_COVERAGE = 0.5

# Bytes outside words: ASCII other than digits and letters.  A-Z become a-z.
_OUTSIDE = [c for c in range(128) if not chr(c).isalnum()]
FOLD = bytes(32 if c in _OUTSIDE else c + 32 if 65 <= c <= 90 else c for c in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, as UTF-8, with A-Z in lower case."""
    return (text or "").encode().translate(FOLD).split()


# The windows that end at a state: their lengths and their items.
Ends = tuple[tuple[int, frozenset[int]], ...]


class WindowAutomaton:
    """Suffix automaton of word sequences that reports the windows ending at each word.

    A window is ``window`` consecutive words of an item; a shorter item is one window.
    """

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW):
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.names: list[str | None] = []
        sequences = []
        for name, text in items:
            if words := words_of(text):
                self.names.append(name)
                sequences.append([self.ids.setdefault(w, len(self.ids)) for w in words])
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(state, word)
        self.shortest = min((min(len(s), window) for s in sequences), default=0)
        self._pack()
        self.windows = self._windows(sequences, window)

    def _clone(self, state: int, via: int, word: int, length: int) -> int:
        """Split off the part of ``state`` that has ``length`` words, reached from ``via``."""
        new = len(self.next)
        self.next.append(dict(self.next[state]))
        self.length.append(length)
        self.link.append(self.link[state])
        self.link[state] = new
        while via >= 0 and self.next[via].get(word) == state:
            self.next[via][word] = new
            via = self.link[via]
        return new

    def _extend(self, last: int, word: int) -> int:
        """Add one word after state ``last``; return the state of the longer sequence."""
        known = self.next[last].get(word)
        if known is not None:
            longer = self.length[last] + 1
            return known if self.length[known] == longer else self._clone(known, last, word, longer)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            exact = self.length[target] == self.length[at] + 1
            self.link[new] = target if exact else self._clone(target, at, word, self.length[at] + 1)
        return new

    def _pack(self) -> None:
        """Keep transitions in flat arrays: nearly all states have one, and only the others need a dict."""
        self.word, self.target = array("i", [-1]) * len(self.next), array("i", [-1]) * len(self.next)
        self.branches: dict[int, dict[int, int]] = {}
        for state, ways in enumerate(self.next):
            if len(ways) == 1:
                [(self.word[state], self.target[state])] = ways.items()
            elif ways:
                self.branches[state] = ways
        self.link, self.length = array("i", self.link), array("i", self.length)
        del self.next

    def _windows(self, sequences: list[list[int]], window: int) -> dict[int, Ends]:
        """Per state, the windows that end its sequence: their length and their items."""
        owners: dict[tuple[int, int], set[int]] = {}
        for item, sequence in enumerate(sequences):
            size, state, matched = min(window, len(sequence)), 0, 0
            for word in sequence:
                state, matched = self.step(state, matched, word)
                at = state
                while self.length[self.link[at]] >= size:
                    at = self.link[at]
                if matched >= size:
                    owners.setdefault((at, size), set()).add(item)
        # Most windows of an item end alike, so equal values are held once.
        held: dict[object, object] = {}
        once_held = lambda value: held.setdefault(value, value)
        own: dict[int, Ends] = {}
        while owners:
            (state, size), found = owners.popitem()
            own[state] = own.get(state, ()) + (once_held((size, once_held(frozenset(found)))),)
        out: dict[int, Ends] = {}
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            if ends := own.pop(state, ()) + out.get(self.link[state], ()):
                out[state] = once_held(ends)
        return out

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """Read a word: the state and length of the longest sequence now matched."""
        while True:
            if self.word[state] == word:
                return self.target[state], matched + 1
            if state in self.branches and word in self.branches[state]:
                return self.branches[state][word], matched + 1
            if not state:
                return 0, 0
            state = self.link[state]
            matched = self.length[state]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Runs [start, end) of words inside windows, and the items of those windows."""
        if not self.shortest or len(words) < self.shortest:
            return [], set()
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        known = np.flatnonzero(np.diff(np.concatenate([[0], ids >= 0, [0]]).astype(np.int8)))
        runs: list[tuple[int, int]] = []
        items: set[int] = set()
        for start, end in known.reshape(-1, 2).tolist():
            if end - start < self.shortest:
                continue
            state = matched = 0
            for at, word in enumerate(ids[start:end].tolist(), start + 1):
                state, matched = self.step(state, matched, word)
                ends = self.windows.get(state)
                if not ends:
                    continue
                for size, found in ends:
                    if size <= matched:
                        items |= found
                        first = at - size
                        while runs and runs[-1][1] >= first:
                            first = min(first, runs.pop()[0])
                        runs.append((first, at))
        return runs, items


HITS = "struct<n_words:long,runs:array<struct<first:long,last:long>>,items:array<string>>"
HITS_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("runs", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def _merge(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def item_blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark items in blocks of about ``block_bytes`` of text; nearly all fit in one."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        yield [(r.item, r.text) for r in part.distinct().collect()]


def scanner(shared: Broadcast):
    """A function of texts and their ``hits`` so far that adds those of one automaton."""

    @F.arrow_udf(HITS)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        automaton, found = shared.value, []
        for value, old in zip(texts.to_pylist(), before.to_pylist()):
            words = words_of(value)
            runs, items = automaton.scan(words)
            names = {automaton.names[i] for i in items if automaton.names[i] is not None}
            if old:
                names |= set(old["items"])
                runs = _merge(runs + [(r["first"], r["last"]) for r in old["runs"]])
            found.append({"n_words": len(words), "runs": [{"first": a, "last": b} for a, b in runs], "items": sorted(names)})
        return pa.array(found, HITS_ARROW)

    return scan


def find_benchmark_words(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with the column ``hits``: its words, the runs of words [first, last) that
    windows of benchmark items cover, and the ids of those items, sorted.  It replaces a column
    of that name.

    A null or empty text has no words; so has an item, which then never matches.  An item
    without an id marks words but is not named.

    A benchmark larger than ``block_bytes`` is read in blocks.  What one block found is written
    before the next, so the driver and each executor hold one automaton, whatever its size.
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession, "benchmark")
    out, shared = docs.withColumn("hits", F.lit(None).cast(HITS)), None
    for number, items in enumerate(item_blocks(benchmark, item, item_text, block_bytes)):
        if shared is not None:
            out = scratch.keep(out, f"block-{number}")
            shared.unpersist()
            if number > 1:
                scratch.drop(f"block-{number - 1}")
        shared = spark.sparkContext.broadcast(WindowAutomaton(items, window))
        out = out.withColumn("hits", once(scanner(shared)(F.col(text), F.col("hits"))))
    return out


def covered(hits: str = "hits"):
    """How many words the runs of ``hits`` cover."""
    return F.aggregate(F.col(f"{hits}.runs"), F.lit(0).cast("long"), lambda n, r: n + r.last - r.first)


@F.arrow_udf(StringType())
def cut_words(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Each text without the bytes from the first to the last word of each run."""
    out = []
    for value, spans in zip(texts.to_pylist(), runs.to_pylist()):
        if spans:
            data = value.encode()
            at = [m.span() for m in WORD.finditer(data)]
            kept, end = [], 0
            for span in spans:
                kept.append(data[end : at[span["first"]][0]])
                end = at[span["last"] - 1][1]
            value = b"".join([*kept, data[end:]]).decode()
        out.append(value)
    return pa.array(out, pa.string())


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW, max_coverage: float = MAX_COVERAGE
) -> DataFrame:
    """``docs`` with benchmark passages cut out of their texts.

    A document of which more than ``max_coverage`` of the words lie in such passages is
    dropped whole.  Documents without a passage are returned as they are, nulls included.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    found = find_benchmark_words(rows, benchmark, window=window)
    kept = found.where(covered() <= F.col("hits.n_words") * max_coverage)
    clean = kept.select("row", cut_words("text", "hits.runs").alias("clean"))
    return clean.select(*[F.col("clean").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the words and benchmark items found in windows of 10 item words."""
    docs = read_input(spark, base_dir, "documents").select("doc_id", "text")
    found = find_benchmark_words(docs, read_input(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        covered().alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits.runs") > 0).alias("contaminated"),
    )
