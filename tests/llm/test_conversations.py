"""All turns here are made up for the tests."""

import hashlib
import random
from itertools import groupby

from parcelhouse.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string"
STEPS = {"": "su", "s": "u", "u": "a", "a": "u"}


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        last = text.rstrip(C.SPACES)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows):
    """The least (cost, edits, lines) of all ways to edit rows, tried one by one."""
    found, best = faults(rows), (4 * len(rows), "D" * len(rows), "")

    def go(at, last, cost, edits, lines):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(rows) and last in ("", "a"):
            best = min(best, (cost, edits, "\n".join(lines)))
        for role in ("user", "assistant"):
            if role[0] in STEPS[last]:
                go(at, role[0], cost + 3, edits + "I", [*lines, f"{role}:"])
        if at == len(rows):
            return
        (own, text), fault = rows[at], found[at]
        go(at + 1, last, cost + 4, edits + "D", lines)
        if fault in ("blank", "duplicate"):
            return
        more = 3 if fault else 0
        if own[:1] and own[:1] in STEPS[last]:
            go(at + 1, own[0], cost + more, edits + "K", [*lines, f"{own}:{text}"])
        for role in ("user", "assistant"):
            if role[0] in STEPS[last]:
                go(at + 1, role[0], cost + 3 + more, edits + "R", [*lines, f"{role}:{text}"])

    go(0, "", 0, "", [])
    return best


def brute(rows):
    out = {}
    order = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or " ", hashlib.md5((" " if r[3] is None else r[3]).encode()).hexdigest())
    for key, own in groupby(sorted(rows, key=order), key=lambda r: r[0]):
        own = list(own)
        turns = [r[1] for r in own if r[1] is not None]
        said = [(r[2] if r[2] is not None else " ", r[3] if r[3] is not None else " ") for r in own]
        kinds = faults(said)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(said, said[1:])]
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        cost, audit, text = cheapest(said)
        counts = [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        out[key] = (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest())
    return out


def run(turns):
    report = C.diagnose(turns)
    digests = {r[0]: r.sha256 for r in C.transcript_digests(C.repair(turns, report)).collect()}
    empty = hashlib.sha256().hexdigest()
    return {r.conv_id: (*r[1:], digests.get(r.conv_id, empty)) for r in report.collect()}


def test_equals_trying_all_edits(spark, make):
    rng = random.Random(4)
    texts = ["Yes.", "No!", "And then", "", " \t", "Why? \n", "Ends so", None, "é."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    rows = [(c, t, rng.choice(roles), rng.choice(texts)) for c in range(150) for t in range(rng.randint(1, 5)) if rng.random() < 0.9]
    rows += [(500, None, "user", "Hi."), (500, None, "assistant", "Yes."), (501, 3, "user", "A."), (501, 3, "user", "A."), (501, 9, "assistant", "B.")]
    rows += [(None, 0, "system", "Be kind."), (None, 1, "user", "Hi."), (None, 2, "assistant", "Hello.")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    turns = make(rows, SCHEMA).selectExpr("*", "'clash' as audit", "1 as key", "2 as place")
    assert run(turns) == brute(rows)


def test_long_conversation_streams_through(make):
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(5000)]
    report = C.diagnose(make(rows, SCHEMA))
    assert report.first().audit == "K" * 5000
    fixed = C.repair(make(rows, SCHEMA), report).collect()
    assert [(r.place, r.role, r.text) for r in fixed] == [r[1:] for r in rows]


def test_no_turns(make):
    turns = make([], SCHEMA)
    assert run(turns) == {}
