"""Stored tables stay right when rows move between months or arrive late."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from parcelhouse.operators.current import current_deliveries
from parcelhouse.operators.events import classify
from parcelhouse.plans import deliveries, orders, sales
from parcelhouse.schemas import INPUTS, Layout, columns
from parcelhouse.session import new_warehouse, run_time

ID = "00000000-0000-4000-8000-00000000000{}"


def at(month, day, hour=0, minute=0):
    return datetime(2024 if month == 12 else 2025, month, day, hour, minute, tzinfo=timezone.utc)


def messages(spark, rows):
    """Made-up messages: number, event and time."""
    data = [
        (None, bytearray(f'{{"id": "{ID.format(e)}", "type": "t"}}', "utf8"), "results", 0, n, t, 0) for n, e, t in rows
    ]
    names = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    schema = INPUTS["event_messages"]
    order = [names.index(f.name) for f in schema.fields]
    return spark.createDataFrame([tuple(r[i] for i in order) for r in data], schema)


def check_events(wh, expected):
    facts = {r.event_id[-1]: r.event_datetime for r in wh.read("fact_events").collect()}
    assert {e: (t.month, t.day) for e, t in facts.items()} == expected
    assert wh.read("hourly_events").agg(F.sum("events_count")).first()[0] == len(expected)


def test_delivery_leaves_its_old_month(spark):
    wh = new_warehouse(spark, "move")
    schema = "pipeline_id string, cost decimal(10,2), estimated_at timestamp, performer_id string, assigned_at timestamp, released_at timestamp, updated_at timestamp"
    feed = lambda t, u: spark.createDataFrame([(ID.format(1), None, t, None, None, None, u)], schema)
    deliveries.load_delivery_facts(wh, current_deliveries(feed(at(12, 3), at(12, 3))), run_time())
    out = deliveries.load_delivery_facts(wh, current_deliveries(feed(at(1, 3), at(1, 4))), run_time())
    assert [r.month for r in out.collect()] == [202501]


def test_order_leaves_its_old_window(spark):
    wh = new_warehouse(spark, "move")
    schema = "id string, source_address_id string, target_address_id string, extra string, registered_at timestamp"
    one = lambda t: spark.createDataFrame([(ID.format(1), "a", "b", None, t)], schema)
    orders.load_order_facts(wh, one(at(12, 3)), at(12, 1), at(1, 1), run_time())
    out = orders.load_order_facts(wh, one(at(1, 3)), at(1, 1), at(1, 31), run_time())
    assert [r.registered_at.month for r in out.collect()] == [1]


def test_mart_hour_without_orders_disappears(spark):
    wh = new_warehouse(spark, "move")
    schema = "order_id long, customer_id long, order_datetime timestamp, amount decimal(15,2)"
    first, later = (1, 1, at(1, 5, 10, 5), None), (1, 1, at(1, 5, 11, 5), None)
    sales.load_hourly_sales_mart(wh, spark.createDataFrame([first], schema), at(1, 5, 11))
    out = sales.load_hourly_sales_mart(wh, spark.createDataFrame([first, later], schema), at(1, 5, 11))
    assert [(r.hour.hour, r.orders_count) for r in out.collect()] == [(11, 1)]


@pytest.mark.parametrize("tail, valid", [("", 1), (" \n", 1), (" xyz", 0), ('{"a":1}', 0), ("]", 0), ("}", 0), (",", 0), (",null", 0), ('],[{"a":1}', 0), ('],"w":{"a":[{}]', 0)])
def test_text_after_the_object_is_refused(spark, tail, valid):
    body = f'{{"id": "{ID.format(1)}", "type": "t", "q": [{{"a": 1}}]}}'
    frame = messages(spark, [(1, 1, at(1, 1))]).withColumn("value", F.lit(bytearray(body + tail, "utf8")))
    assert classify(frame).where("reason is null").count() == valid


def test_merges_stage_keys_only(spark):
    """Rewriting part of a table copies none of its other columns to the checkpoint folder."""
    wh = new_warehouse(spark, "lean_merge")
    layout = Layout(columns("id string, at timestamp, text string"), ("id",), "at", ("at",))
    rows = lambda text, *ids: spark.createDataFrame([(str(i), datetime(2025, 1 + i % 2, 1, tzinfo=timezone.utc), text) for i in ids], layout.schema)
    wh.merge_keyed("keyed", layout, rows("old", 1, 2, 3), None, 2)
    wh.merge_months("monthly", rows("old", 1, 2, 3), layout, "id")
    staged, stage = [], wh.stage
    wh.stage = lambda df: staged.append(df.columns) or stage(df)
    wh.merge_keyed("keyed", layout, rows("new", 2, 4), rows("", 3).select("id"), 2)
    wh.merge_months("monthly", rows("new", 2, 4), layout, "id")
    assert staged and not any("text" in names for names in staged)
    held = lambda table: {(r.id, r.text) for r in wh.read(table).collect()}
    assert held("keyed") == {("1", "old"), ("2", "new"), ("4", "new")}
    assert held("monthly") == {("1", "old"), ("2", "new"), ("3", "old"), ("4", "new")}


def test_rows_are_replaced_without_asking_the_table_first(spark, monkeypatch):
    """What a partition will hold is not computed before it is written; one left empty still goes."""
    wh = new_warehouse(spark, "one_pass")
    layout = Layout(columns("id string, at timestamp"), ("id",), "at", ("at",))
    times = {"1": at(1, 5), "2": at(2, 5), "3": None, "4": at(2, 6)}
    rows = spark.createDataFrame([*times.items()], layout.schema)
    wh.merge_keyed("keyed", layout, rows, None, 2)
    wh.write_months("monthly", rows, layout)
    ids = lambda table: {r.id for r in wh.read(table).toLocalIterator()}
    asked, collect = [], type(rows).collect
    monkeypatch.setattr(type(rows), "collect", lambda df: asked.extend(df.inputFiles()) or collect(df))
    wh.merge_keyed("keyed", layout, rows.where("id = '1'"), None, 2)
    wh.delete_where("keyed", layout, F.col("id") == "2", {0, 1})
    wh.delete_from_months("monthly", layout, rows.where("id in ('1', '2', '3')").select("id"), {202501, 202502, None})
    assert not asked
    monkeypatch.undo()
    assert ids("keyed") == {"1", "3", "4"}
    assert ids("monthly") == {"4"} and wh.months("monthly") == [202502]
    wh.delete_where("monthly", layout, F.col("id") == "4", {202502}, "month")
    assert wh.read("monthly").isEmpty() and wh.months("monthly") == []


def test_a_merge_by_month_is_computed_once(spark, monkeypatch):
    """The merged rows are not asked for their months first; a month left empty still goes."""
    wh = new_warehouse(spark, "one_merge")
    layout = Layout(columns("id string, at timestamp"), ("id",), "at", ("at",))
    rows = lambda *given: spark.createDataFrame(list(given), layout.schema)
    wh.merge_months("monthly", rows(("1", at(12, 5)), ("2", None), (None, at(1, 5)), ("3", at(1, 6)), ("4", at(2, 5))), layout, "id")
    february = set(wh.read("monthly").where("month = 202502").inputFiles())
    asked, collect = [], type(wh.read("monthly")).collect
    monkeypatch.setattr(type(wh.read("monthly")), "collect", lambda df: asked.extend(df.inputFiles()) or collect(df))
    for _ in range(2):
        wh.merge_months("monthly", rows(("1", at(1, 7)), ("2", at(1, 8))), layout, "id")
    assert not asked
    monkeypatch.undo()
    assert sorted((r.id or "", r.month) for r in wh.read("monthly").collect()) == [("", 202501), ("1", 202501), ("2", 202501), ("3", 202501), ("4", 202502)]
    assert sorted(wh.months("monthly")) == [202501, 202502]
    assert february == set(wh.read("monthly").where("month = 202502").inputFiles())


def test_a_batch_looks_up_its_stored_deliveries_once(spark, monkeypatch):
    monkeypatch.setattr("parcelhouse.sources.tables.FEW_KEYS", 0)
    wh = new_warehouse(spark, "one_lookup")
    schema = INPUTS["delivery_updates"]

    def feed(*given):
        rows = [{"pipeline_id": i, "estimated_at": t, "performer_id": None, "updated_at": u} for i, t, u in given]
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    deliveries.refresh_hourly_deliveries(wh, feed(("A", at(1, 5), at(1, 5)), ("b", None, at(1, 6)), ("c", at(1, 7), at(1, 7))), run_time())
    lookups, stage = [], wh.stage
    wh.stage = lambda df: lookups.append("pipeline_id" in df.columns and df.inputFiles() != []) or stage(df)
    out = deliveries.refresh_hourly_deliveries(wh, feed(("a", at(2, 5), at(1, 8)), ("B", at(1, 9), at(1, 1)), ("d", None, at(1, 9))), run_time())
    assert sum(lookups) == 1
    assert {(r.hour and r.hour.month, r.deliveries_count) for r in out.collect()} == {(2, 1), (None, 2), (1, 1)}
    assert sorted(r.pipeline_id for r in wh.read("ods_deliveries").collect()) == ["a", "b", "c", "d"]
