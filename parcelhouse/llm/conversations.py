"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

Each turn becomes a letter for its role and fault, each conversation a signature of such
letters.  What the rest of a conversation costs depends only on the signature's end, so
all signatures share their ends in one automaton: every node is solved once per state of
the grammar, however many conversations pass through it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelhouse.llm.scratch import Scratch

SPACES = " \t\n\x0b\x0c\r"
INSERT = REROLE = TRUNCATED = 3
DELETE = 4

# Grammar states: nothing yet, after the system turn, after a user turn, after an assistant
# turn.  In each, one role may be written next (a system turn can only be kept, and only first).
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL_PAIRS = frozenset(("su", "ua", "au"))

REPORT = "signature string, gaps long, blank long, duplicate long, truncated long, illegal long"


def _rows(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    value = F.coalesce(F.col(text), F.lit(" "))
    return turns.select(
        F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role), F.lit(" ")).alias("role"),
        F.md5(value.cast("binary")).alias("digest"), value.alias("text")
    )


def _batch(columns: list[list], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order: its signature and its faults."""
    kind, letters, names = None, [], ["key", *[c.split()[0] for c in REPORT.split(", ")]]
    key = first = last = before = None
    turns, faults = 0, dict.fromkeys("bdti", 0)

    def finish() -> tuple:
        gaps = 0 if first is None else last - first + 1 - turns
        return (key, "".join(letters), gaps, *faults.values())

    for batch in batches:
        kind, done = batch.schema.field("key").type, []
        for own, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if not letters or own != key:
                if letters:
                    done.append(finish())
                key, first, last, before, turns = own, None, None, None, 0
                letters, faults = [], dict.fromkeys("bdti", 0)
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
            if fault:
                faults[fault] += 1
            if before is not None and before + initial not in LEGAL_PAIRS:
                faults["i"] += 1
            before = initial
            letter = initial if initial in INITIALS else "o"
            letters.append("x" if fault in ("b", "d") else letter.upper() if fault == "t" else letter)
        if done:
            yield _batch(list(zip(*done)), [kind, pa.string(), *[pa.int64()] * 5], names)
    if letters:
        yield _batch(list(zip(finish())), [kind, pa.string(), *[pa.int64()] * 5], names)


Node = tuple[tuple[float, str], ...]


def _with_inserts(best: list[tuple[float, str]]) -> Node:
    """Let each state insert a turn first where that is cheaper, or as cheap and named earlier."""
    out = list(best)
    for state in (USER, ASSISTANT):
        out[state] = min(best[state], (INSERT + best[NEXT[state]][0], "I"))
    for state in (START, SYSTEM):
        out[state] = min(best[state], (INSERT + out[USER][0], "I"))
    return tuple(out)


END = _with_inserts([(0, ""), (float("inf"), ""), (float("inf"), ""), (0, "")])


def extend_node(letter: str, after: Node) -> Node:
    """Per state, the least cost from a turn to the end, and the first edit on that way.

    Each edit leads to one state only, so equal costs are settled by the edit's letter.
    """
    best = []
    extra = TRUNCATED if letter.isupper() else 0
    role = INITIALS.get(letter.lower())
    for state, goal in enumerate(NEXT):
        options = [(DELETE + after[state][0], "D")]
        if letter != "x":
            options.append((REROLE + extra + after[goal][0], "R"))
            if role == goal or role == SYSTEM and state == START:
                options.append((extra + after[role][0], "K"))
        best.append(min(options))
    return _with_inserts(best)


def _walk(signature: str, nodes: list[Node]) -> str:
    """The edits along the best way from the first turn; ``nodes`` are by distance to the end."""
    edits, state, left = [], START, len(signature)
    while edit := nodes[left][state][1]:
        edits.append(edit)
        if edit == "K":
            state = INITIALS[signature[-left].lower()]
        elif edit != "D":
            state = NEXT[state]
        left -= edit != "I"
    return "".join(edits)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of signatures that are sorted from the end.

    The nodes of the last signature are kept; the next one goes on where their ends part.
    """
    before, nodes = "", [END]
    for batch in batches:
        out = []
        for signature in batch.column(0).to_pylist():
            reverse = signature[::-1]
            same = next((i for i, (a, b) in enumerate(zip(reverse, before)) if a != b), min(len(reverse), len(before)))
            del nodes[same + 1 :]
            for letter in reverse[same:]:
                nodes.append(extend_node(letter, nodes[-1]))
            before = reverse
            out.append((signature, nodes[-1][START][0], _walk(signature, nodes)))
        if out:
            yield _batch(list(zip(*out)), [pa.string(), pa.int64(), pa.string()], ["signature", "cost", "audit"])


def diagnose(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation, its faults and the cheapest edits that repair it.

    Columns: ``key``; gaps (turn numbers missing between the first and the last); blank,
    duplicate and truncated turns, each counted by its first fault; illegal (neighbours whose
    roles may not follow each other); cost; and audit, a letter per edit in order: Keep,
    Rerole, Delete, Insert.  The result starts with at most one system turn, then users and
    assistants take turns, and an assistant ends it; a conversation may also end up empty.

    Turns are taken by number, nulls first, then by role and text.  A null role or text is
    one space.  A null key is a conversation like any other.
    """
    scratch = Scratch(turns.sparkSession, "conversations")
    rows = _rows(turns, key, turn, role, text)
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    rows = rows.select("key", "turn", "role", "digest", last.alias("last")).repartition("key")
    copy = F.row_number().over(Window.partitionBy("key", "role", "digest").orderBy("turn"))
    fault = F.when(F.col("last") == "", "b").when(copy > 1, "d").when(~F.col("last").isin(*".!?"), "t")
    rows = rows.select("key", "turn", "role", "digest", fault.alias("fault")).sortWithinPartitions("key", "turn", "role", "digest")
    rows = rows.select("key", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    kind = rows.schema["key"].dataType.simpleString()
    traced = scratch.keep(rows.mapInArrow(_trace, f"key {kind}, {REPORT}"), "traced")
    ends = F.reverse("signature")
    distinct = traced.select("signature").distinct().repartitionByRange(ends).sortWithinPartitions(ends)
    solved = scratch.keep(distinct.mapInArrow(_solve, "signature string, cost long, audit string"), "solved")
    return traced.join(solved, "signature").select(
        F.col("key").alias(key), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns; each conversation starts with a row that holds its edits."""
    key, audit, at, state, place = None, "", 0, START, 0
    for batch in batches:
        kind, out = batch.schema.field("key").type, []

        def put(role: str, text: str, edit: str) -> None:
            nonlocal place
            out.append((key, place, role, text, edit))
            place += 1

        def insert() -> None:
            nonlocal at, state
            while audit[at : at + 1] == "I":
                state, at = NEXT[state], at + 1
                put(ROLES[state], "", "I")

        for own, role, text, edits in zip(*(batch.column(c).to_pylist() for c in ("key", "role", "text", "audit"))):
            if edits is not None:
                key, audit, at, state, place = own, edits, 0, START, 0
                insert()
                continue
            edit, at = audit[at], at + 1
            if edit == "K":
                state = INITIALS[role[0]]
                put(role, text, edit)
            elif edit == "R":
                state = NEXT[state]
                put(ROLES[state], text, edit)
            insert()
        if out:
            types = [kind, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield _batch(list(zip(*out)), types, ["key", "place", "role", "text", "edit"])


def repair(
    turns: DataFrame, report: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired conversations: columns ``key``, place (from 0), role, text and edit.

    ``report`` is what :func:`diagnose` returns for the same turns.  A conversation passes
    through one task as a stream, in order, and is never held whole.
    """
    rows = _rows(turns, key, turn, role, text).withColumn("follows", F.lit(True))
    edits = report.select(F.col(key).alias("key"), "audit", F.lit(False).alias("follows"))
    both = rows.unionByName(edits, allowMissingColumns=True).repartition("key")
    both = both.sortWithinPartitions("key", "follows", "turn", "role", "digest").select("key", "role", "text", "audit")
    kind = both.schema["key"].dataType.simpleString()
    fixed = both.mapInArrow(_apply, f"key {kind}, place long, role string, text string, edit string")
    return fixed.withColumnRenamed("key", key)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """Per repaired conversation, the SHA-256 of its lines ``role:text``, joined by newlines.

    Takes the rows as :func:`repair` gives them, and hashes them as they pass.
    """
    key = repaired.columns[0]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, lines, kind = None, None, None
        for batch in batches:
            kind, done = batch.column(0).type, []
            for own, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not place:
                    if lines:
                        done.append((name, lines.hexdigest()))
                    name, lines = own, hashlib.sha256()
                lines.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield _batch(list(zip(*done)), [kind, pa.string()], [key, "sha256"])
        if lines:
            yield _batch([[name], [lines.hexdigest()]], [kind, pa.string()], [key, "sha256"])

    kind = repaired.schema[key].dataType.simpleString()
    return repaired.select(key, "place", "role", "text").mapInArrow(digest, f"`{key}` {kind}, sha256 string")
