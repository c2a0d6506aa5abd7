"""Past order states equal a replay of the changes one by one."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from parcelhouse.operators import history
from parcelhouse.schemas import INPUTS

DAY = datetime(2025, 1, 1, tzinfo=timezone.utc)


def replay(first, log):
    """Versions and audited changes of a log that is applied in order."""
    versions, audit, current, counts = {}, {}, {}, {}

    def start(key, image, at):
        counts[key] = counts.get(key, 0) + 1
        current[key] = (counts[key], image)
        versions[key, counts[key]] = (*image, at, None)

    def end(key, at):
        number, _ = current.pop(key)
        versions[key, number] = (*versions[key, number][:5], at)

    for key, *image in first:
        start(key, tuple(image), None)
    for seq, (op, at, key, *image) in sorted(log.items()):
        if op == "T":
            for other in list(current):
                end(other, at)
        elif key is not None and op in ("I", "U", "D"):
            old = current.get(key)
            audit[seq] = (op, key, at, old is not None, *(old[1] if old else (None,) * 4))
            if old:
                end(key, at)
            if op != "D":
                start(key, tuple(image), at)
    return versions, audit


@pytest.mark.parametrize("hot", [0.0, 0.9])
def test_equals_sequential_replay(spark, hot):
    """With ``hot``, most changes are of one order, which then spans many ranges."""
    rng = random.Random(3)
    image = lambda: (rng.choice(["a", "b", None]), rng.choice(["c", "d"]), f"note {rng.random()}", DAY)
    first = [(f"o{i}", *image()) for i in range(20)]
    log = {}
    for seq in range(0, 1200, 3):
        op = rng.choice("IUUUDDX") if rng.random() > 0.02 else "T"
        key = None if op == "T" or rng.random() < 0.02 else "o7" if rng.random() < hot else f"o{rng.randrange(30)}"
        log[seq - 50] = (op, DAY + timedelta(minutes=seq), key, *(image() if op in "IU" else (None,) * 4))
    rows = [{"op": c[0], "seq": s, "changed_at": c[1], **dict(zip(("id", "source_address_id", "target_address_id", "extra", "registered_at"), c[2:]))} for s, c in log.items()]
    rows += rows[::7]
    rng.shuffle(rows)
    schema = INPUTS["order_changes"]
    changes = spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema)
    snapshot = spark.createDataFrame(first, "id string, source_address_id string, target_address_id string, extra string, registered_at timestamp")
    versions, audit = replay(first, log)
    utc = lambda r: tuple(v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in r)
    assert {(r.id, r.version): utc(r[2:]) for r in history.order_versions(snapshot, changes).collect()} == versions
    assert {r.seq: utc(r[1:]) for r in history.changes_with_previous(snapshot, changes).collect()} == audit


def test_no_changes(spark):
    snapshot = spark.createDataFrame([("o", "a", "b", None, DAY)], "id string, source_address_id string, target_address_id string, extra string, registered_at timestamp")
    changes = spark.createDataFrame([], INPUTS["order_changes"])
    assert [(r.version, r.valid_from, r.valid_to) for r in history.order_versions(snapshot, changes).collect()] == [(1, None, None)]
    assert history.changes_with_previous(snapshot, changes).collect() == []
    assert history.order_versions(snapshot.limit(0), changes).collect() == []
