"""Sessions, keyless events and the demand forecast on small rows made up for the tests."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from parcelhouse.operators.events import accepted_events, keyless_events, payload_integer_text
from parcelhouse.plans.events import store_keyless_events
from parcelhouse.plans.orders import FORECAST_CUT, order_demand_forecast
from parcelhouse.session import new_warehouse
from parcelhouse.schemas import TOPIC_MESSAGES

START = datetime(2025, 1, 1, 23, 50, tzinfo=timezone.utc)
UUID = "0a0a0a0a-0000-4000-8000-00000000000"


def messages(spark, values):
    rows = [(None, v.encode(), "results", 0, n, START + timedelta(minutes=n), 0) for n, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_MESSAGES)


def test_integers_of_any_size_are_users(spark):
    given = ["7", "-12", "123456789012345678901", "9" * 45, "7.0", "1e3", '"7"', "null", "[7]", "true"]
    feed = messages(spark, [f'{{"id": "{UUID}{n}", "type": "x", "user_id": 5, "user_id": {g}}}' for n, g in enumerate(given)])
    users = {"user_id": payload_integer_text(F.col("payload"), F.col("event_data"), "user_id")}
    found = accepted_events(feed, users, []).orderBy("offset").collect()
    assert [r.user_id for r in found] == given[:4] + [None] * 6


def test_keyless_events_are_stored_once(spark):
    values = [
        '{"type": "a"}',
        '{"type": "a"}',
        '{"id": null, "type": "b", "x": {"id": 1}}',
        '{"id": 5, "type": "b"}',
        '{"id": "", "type": "b"}',
        f'{{"id": "{UUID}0", "type": "b"}}',
        '{"type": ""}',
        '{"type": 5}',
        '{"other": 5}',
        '["type"]',
        "{",
    ]
    feed = messages(spark, values)
    wh = new_warehouse(spark, "keyless_test")
    first = store_keyless_events(wh, feed.where("offset < 2"), START).collect()
    both = store_keyless_events(wh, feed, START + timedelta(hours=1)).orderBy("offset").collect()
    assert [r.offset for r in both] == [0, 1, 2]
    assert {r.event_id for r in first} == {r.event_id for r in both[:2]}
    assert len({r.event_id for r in both}) == 3
    assert [r.load_timestamp.hour for r in both] == [first[0].load_timestamp.hour] * 2 + [(first[0].load_timestamp + timedelta(hours=1)).hour]
    assert keyless_events(feed).where(~F.col("event_id").rlike("^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$")).isEmpty()


@pytest.mark.parametrize("tables,share", [("sf0.01", 0.9), ("sf0.1", 0.5)])
def test_forecast_beats_the_mean(spark, data_root, tables, share):
    base = f"{data_root}/{tables}"
    expected = {r.hour: r.expected_orders for r in order_demand_forecast(spark, base).collect()}
    assert len(expected) == 168
    orders = spark.read.parquet(f"{base}/order_source.parquet").groupBy(F.date_trunc("hour", "registered_at").alias("hour")).count()
    true = {r.hour: r["count"] for r in orders.collect()}
    cut = min(expected)
    before = {h: n for h, n in true.items() if h < cut}
    mean = sum(before.values()) / ((cut - min(before)) / timedelta(hours=1))
    error = sum((e - true.get(h, 0)) ** 2 for h, e in expected.items())
    assert error <= share * sum((mean - true.get(h, 0)) ** 2 for h in expected), (error, FORECAST_CUT)
