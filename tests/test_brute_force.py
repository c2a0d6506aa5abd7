"""Change-log replay against a literal, one-change-at-a-time replay in plain Python."""

import pyarrow.parquet as pq
import pytest

from parcelhouse.plans import orders

COLUMNS = ("id", "source_address_id", "target_address_id", "extra", "registered_at")


def key(row) -> tuple:
    t = row["registered_at"]
    return tuple(row[k] for k in COLUMNS[:4]) + (None if t is None else t.timestamp(),)


def replay(base: str) -> set:
    source = pq.read_table(f"{base}/order_source.parquet").to_pylist()
    changes = {}
    for c in pq.read_table(f"{base}/order_changes.parquet").to_pylist():
        changes.setdefault(c["seq"], c)
    state = {r["id"]: r for r in source}
    for seq in sorted(changes):
        c = changes[seq]
        if c["op"] == "T":
            state = {}
        elif c["id"] is None:
            continue
        elif c["op"] in ("I", "U"):
            state[c["id"]] = c
        elif c["op"] == "D":
            state.pop(c["id"], None)
    return {key(r) for r in state.values()}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_replica_equals_sequential_replay(spark, request, tables):
    base = request.getfixturevalue(tables)
    got = {key(r) for r in orders.current_orders(spark, base).collect()}
    assert got == replay(base)
