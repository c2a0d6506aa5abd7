import zlib
from collections import Counter, defaultdict

from parcelhouse.llm import sharding as S


def test_documents_fill_shards_evenly(spark, make, tmp_path):
    rows = [(i, "xä" * (i % 97)) for i in range(3000)] + [(None, None)] * 3 + [(7, "again"), (7, "again"), (8, "")]
    make(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = S.document_shards(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in out) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows
    )
    slots, sizes = defaultdict(list), Counter()
    for r in out:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 30


def test_editing_the_map_moves_few_slots():
    loads = {s: 50 + s % 13 for s in range(1000)}
    first = S.place_slots(loads, 10)
    assert S.place_slots(loads, 10, first) == first
    grown = S.place_slots(loads, 11, first)
    moved = {s for s in loads if grown[s] != first[s]}
    assert len(moved) < 110 and sum(grown[s] == 10 for s in moved) > 0.9 * len(moved)
    shrunk = S.place_slots(loads, 9, first)
    assert set(shrunk.values()) == set(range(9))


def test_map_keeps_versions_and_rows_keep_columns(spark, make, tmp_path):
    docs = make([(i, "t" * i, "old") for i in range(50)], "doc_id long, text string, shard string")
    records = docs.select(S.record_size(docs.text).alias("size"), S.record_slot(docs.doc_id, docs.text, 64).alias("slot"))
    slot_map = S.SlotMap(spark, f"{tmp_path}/map", slots=64)
    one = {r.slot: r.shard for r in slot_map.rebalance(records, 3).collect()}
    slot_map.rebalance(records, 4)
    assert {r.slot: r.shard for r in slot_map.read(1).collect()} == one
    assert slot_map.read().agg({"shard": "max"}).first()[0] == 3


def test_a_reopened_map_shards_new_documents(spark, make, tmp_path):
    docs = lambda ids: make([(i, f"text {i}" * (i % 9)) for i in ids], "doc_id long, text string")
    records = lambda d: d.select(S.record_size(d.text).alias("size"), S.record_slot(d.doc_id, d.text).alias("slot"))
    old, new = docs(range(50)), docs(range(50, 3000))
    first = S.SlotMap(spark, f"{tmp_path}/map").rebalance(records(old), 4)
    before = {r.doc_id: r.shard for r in S.shard_records(new, first).collect()}
    assert len(before) == 2950 and min(Counter(before.values()).values()) > 500
    again = S.SlotMap(spark, f"{tmp_path}/map")
    assert again.version == 1
    edited = again.rebalance(records(old.union(new)), 4)
    after = {r.doc_id: r.shard for r in S.shard_records(old.union(new), edited).collect()}
    assert again.version == 2 and len(after) == 3000
    assert sum(after[i] != shard for i, shard in before.items()) < 600


def test_empty(spark, make, tmp_path):
    make([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert S.document_shards(spark, str(tmp_path)).collect() == []
