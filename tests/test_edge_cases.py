"""Hand-worked cases: NULLs, boundaries, ties, conflicts and bad payloads.

All ids, payloads and amounts below are made up for the tests.
"""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelhouse.operators import events as ev
from parcelhouse.operators import reports, rollups
from parcelhouse.operators.current import current_deliveries, orders_once
from parcelhouse.operators.validate import validate_deliveries, validate_order_changes
from parcelhouse.plans.deliveries import refresh_hourly_deliveries
from parcelhouse.schemas import DELIVERY_UPDATES, ORDER_CHANGES, ORDER_SOURCE, PURCHASES, TOPIC_MESSAGES
from parcelhouse.session import new_warehouse

UTC = timezone.utc


def t(h, m=0, s=0, us=0, day=1):
    return datetime(2024, 1, day, h, m, s, us, tzinfo=UTC)


def naive(x):
    return x.astimezone(UTC).replace(tzinfo=None) if x is not None and x.tzinfo else x


# Deliveries d1..d5 of couriers p1, p2 and none (ids made up for the test).
UPDATES = [
    ("d1", Decimal("10.00"), t(10, 5), "p1", t(10, 10), t(10, 40), t(12)),
    ("d2", Decimal("20.00"), t(10, 59, 59, 999000), "p1", t(11), t(11, 10), t(12)),
    ("d3", None, t(10, 30), "p1", t(10, 35), None, t(12)),
    ("d4", Decimal("5.00"), t(11), "p2", None, t(11, 30), t(12)),
    ("d5", Decimal("7.00"), t(11, 15), None, None, None, t(12)),
]


@pytest.fixture
def updates(spark):
    return spark.createDataFrame(UPDATES, DELIVERY_UPDATES)


def rows(df, *cols):
    return sorted(
        (tuple(naive(v) if isinstance(v, datetime) else v for v in r) for r in df.select(*cols).collect()),
        key=repr,
    )


def test_hourly_deliveries_groups(updates):
    got = rows(rollups.hourly_deliveries(current_deliveries(updates)), "hour", "performer_id",
               "deliveries_count", "total_cost", "avg_cost", "completed_count")
    assert got == sorted([
        (datetime(2024, 1, 1, 10), "p1", 3, Decimal("30.00"), 15.0, 2),
        (datetime(2024, 1, 1, 11), "p2", 1, Decimal("5.00"), 5.0, 1),
        (datetime(2024, 1, 1, 11), None, 1, Decimal("7.00"), 7.0, 0),
    ], key=repr)


def test_courier_ranking_puts_null_time_last(updates):
    got = [tuple(r) for r in reports.courier_ranking(current_deliveries(updates)).collect()]
    assert got == [(1, "p1", 2, 15.0, 1200.0), (2, "p2", 1, 5.0, None)]


def test_refresh_keeps_true_mean(spark, updates):
    wh = new_warehouse(spark, "edge_refresh")
    first = updates.where(F.col("pipeline_id") == "d1")
    rest = updates.where(F.col("pipeline_id") != "d1")
    refresh_hourly_deliveries(wh, first, t(12))
    out = refresh_hourly_deliveries(wh, rest, t(13))
    p1 = out.where(F.col("performer_id") == "p1").first()
    assert p1["avg_cost"] == 15.0 and p1["deliveries_count"] == 3


def test_refresh_moves_changed_delivery(spark, updates):
    wh = new_warehouse(spark, "edge_move")
    refresh_hourly_deliveries(wh, updates, t(12))
    # d4 is re-assigned to p1 with a later estimate, in a later feed row.
    moved = spark.createDataFrame(
        [("D4", Decimal("5.00"), t(12, 5), "P1", t(12, 6), None, t(13))], DELIVERY_UPDATES
    )
    out = refresh_hourly_deliveries(wh, moved, t(13))
    groups = rows(out, "hour", "performer_id", "deliveries_count")
    assert (datetime(2024, 1, 1, 11), "p2", 1) not in groups
    assert (datetime(2024, 1, 1, 12), "p1", 1) in groups


def test_latest_row_wins_and_null_overwrites(spark):
    feed = spark.createDataFrame(
        [
            ("AA", Decimal("1.00"), t(1), "x", t(2), None, t(5)),
            ("aa", None, t(1), "x", t(2), t(3), t(6)),
            ("aa", Decimal("9.00"), t(1), "x", None, None, t(4)),
        ],
        DELIVERY_UPDATES,
    )
    [row] = current_deliveries(feed).collect()
    assert row["pipeline_id"] == "aa" and row["cost"] is None and naive(row["released_at"]) == naive(t(3))


def test_trailing_window_is_inclusive_without_upper_bound(spark):
    df = spark.createDataFrame([(t(10, 59, 59, 999000),), (t(11),), (t(12, 30),)], "ts timestamp")
    got = rows(reports.since(df, "ts", t(12), timedelta(hours=1)), "ts")
    assert got == [(naive(t(11)),), (naive(t(12, 30)),)]


def _orders(spark, data):
    return spark.createDataFrame(
        [(i, "s", "t", extra, t(1)) for i, extra in data], ORDER_SOURCE
    )


def _changes(spark, data):
    return spark.createDataFrame(
        [(op, seq, t(2), i, "s" if i else None, "t" if i else None, None, t(1) if i else None)
         for op, seq, i in data],
        ORDER_CHANGES,
    )


def test_hourly_orders_counts_distinct_addresses(spark):
    orders = spark.createDataFrame(
        [("x1", "a", "b", None, t(10, 1)), ("x2", "a", "c", None, t(10, 2))], ORDER_SOURCE
    )
    [row] = rollups.hourly_orders(orders).collect()
    assert (row["orders_count"], row["unique_source_addresses"], row["unique_target_addresses"]) == (2, 1, 2)


def test_routes_are_directed(spark):
    orders = spark.createDataFrame(
        [("x1", "a", "b", None, t(1)), ("x2", "b", "a", None, t(1))], ORDER_SOURCE
    )
    assert rollups.route_counts(orders).count() == 2


def test_hourly_sales_truncates_mean(spark):
    purchases = spark.createDataFrame(
        [(1, 7, t(10), Decimal("0.01")), (2, 7, t(10, 30), Decimal("0.02")), (3, None, t(10, 40), None)],
        PURCHASES,
    )
    [row] = rollups.hourly_sales(orders_once(purchases)).collect()
    assert row["orders_count"] == 3
    assert row["total_amount"] == Decimal("0.03") and row["avg_order_amount"] == Decimal("0.01")


def test_purchase_correction_latest_wins(spark):
    purchases = spark.createDataFrame(
        [(1, 7, t(10), Decimal("5.00")), (1, 7, t(11), Decimal("6.00")), (1, 7, None, Decimal("9.00"))],
        PURCHASES,
    )
    [row] = orders_once(purchases).collect()
    assert row["amount"] == Decimal("6.00")


def test_freshness(spark):
    df = spark.createDataFrame([(t(10, 30),)], "load_timestamp timestamp")
    assert rollups.hours_since_latest(df, "load_timestamp", t(12)).first()[0] == 1.5
    empty = df.where(F.lit(False))
    assert rollups.hours_since_latest(empty, "load_timestamp", t(12)).collect()[0][0] is None


def test_sum_by_key_drops_zero_sums(spark):
    parts = spark.createDataFrame(
        [("k", 1, Decimal("5.00")), ("k", -1, Decimal("-5.00")), ("j", 1, Decimal("1.00"))],
        "key string, n int, amount decimal(10,2)",
    )
    assert rows(rollups.sum_by_key(parts, ["key"], ["n", "amount"]), "key") == [("j",)]


UUID1 = "8548aaad-c7a7-4957-8a88-a2aefa11dc3f"
UUID2 = "c61b91b7-e8de-4100-842a-40fa6fa6108e"


def _messages(spark, values):
    data = [
        (None, v if v is None else bytearray(v), "results", 0, i, t(1, i), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(data, TOPIC_MESSAGES)


def test_bad_payloads_each_get_a_reason(spark):
    # Made-up payloads, one per rule.
    values = [
        b'{"id": "' + UUID1.encode() + b'", "type": "x"',
        b'{"type": "x"}',
        b'{"id": "evt-1", "type": "x"}',
        b'{"id": "' + UUID1.encode() + b'"}',
        b'{"id": "' + UUID2.encode() + b'", "type": "' + b"t" * 51 + b'"}',
        b'[{"id": "' + UUID1.encode() + b'", "type": "x"}]',
        b'{"id": "' + UUID1.encode() + b'", "type": "x\xff"}',
        None,
        b'{"id": 5, "type": "x"}',
    ]
    got = [r["reason"] for r in ev.classify(_messages(spark, values)).orderBy("offset").collect()]
    assert got == [
        ev.NOT_OBJECT, ev.BAD_ID, ev.BAD_ID, ev.BAD_TYPE, ev.BAD_TYPE,
        ev.NOT_OBJECT, ev.UNDECODABLE, ev.UNDECODABLE, ev.BAD_ID,
    ]


def test_repeated_type_takes_last_value_and_id_is_lowered(spark):
    value = b'{"id": "' + UUID1.upper().encode() + b'", "type": "a", "type": "b"}'
    [row] = ev.accepted_events(_messages(spark, [value])).collect()
    assert row["event_type"] == "b" and row["event_id"] == UUID1


def test_first_message_by_time_is_accepted(spark):
    late_copy = b'{"id": "' + UUID1.encode() + b'", "type": "later"}'
    early = b'{"id": "' + UUID1.encode() + b'", "type": "early"}'
    msgs = _messages(spark, [late_copy, early]).withColumn(
        "timestamp", F.when(F.col("offset") == 1, F.lit(t(0))).otherwise(F.col("timestamp"))
    )
    [row] = ev.accepted_events(msgs).collect()
    assert row["event_type"] == "early"
    split = ev.split_messages(msgs)
    assert split.where(F.col("reason") == ev.REPEATED_ID).count() == 1


def test_payload_key_search_counts_json_null(spark):
    values = [
        b'{"id": "' + UUID1.encode() + b'", "type": "x", "trace": null}',
        b'{"id": "' + UUID2.encode() + b'", "type": "x", "inner": {"trace": 1}}',
    ]
    found = reports.payload_key_search(ev.accepted_events(_messages(spark, values)), "trace")
    assert [r["event_id"] for r in found.collect()] == [UUID1]


def test_payload_value_search_compares_numbers_by_value(spark):
    values = [
        b'{"id": "' + UUID1.encode() + b'", "type": "x", "user_id": 7.0}',
        b'{"id": "' + UUID2.encode() + b'", "type": "x", "user_id": "7"}',
    ]
    acc = ev.accepted_events(_messages(spark, values))
    assert [r["event_id"] for r in reports.payload_value_search(acc, "user_id", 7).collect()] == [UUID1]
    assert [r["event_id"] for r in reports.payload_value_search(acc, "user_id", "7").collect()] == [UUID2]


def test_delivery_validation_codes(spark):
    feed = spark.createDataFrame(
        [
            ("not-a-uuid", Decimal("-1.00"), None, "bad", t(2), t(1), t(3)),
            (UUID1.upper(), None, None, None, None, None, t(3)),
        ],
        DELIVERY_UPDATES,
    )
    got = rows(validate_deliveries(feed), "pipeline_id", "is_valid", "reason")
    assert got == sorted([
        ("not-a-uuid", False, "bad_pipeline_id,bad_performer_id,negative_cost,release_before_assign"),
        (UUID1.upper(), True, None),
    ], key=repr)


def test_order_change_validation_codes(spark):
    ch = spark.createDataFrame(
        [
            ("X", 1, t(1), None, None, None, None, None),
            ("I", 2, t(1), "nope", "a", UUID2, None, None),
            ("T", 3, t(1), None, None, None, None, None),
            ("D", 4, t(1), UUID1, None, None, None, None),
        ],
        ORDER_CHANGES,
    )
    got = [(r["seq"], r["reason"]) for r in validate_order_changes(ch).orderBy("seq").collect()]
    assert got == [(1, "bad_op"), (2, "bad_id,bad_address,missing_registered_at"), (3, None), (4, None)]


def test_dag_run_success_follows_last_try(spark):
    from parcelhouse.schemas import TASK_RUNS

    # Made-up runs: r1 retries its failed task and succeeds; r2 has a task still running.
    runs = spark.createDataFrame(
        [
            ("d", "extract", "r1", t(1), t(1), t(1, 5), "failed", 1),
            ("d", "extract", "r1", t(1), t(1, 10), t(1, 20), "success", 2),
            ("d", "load", "r1", t(1), t(1, 21), t(1, 30), "success", 1),
            ("d", "extract", "r2", t(2), t(2), None, "running", 1),
        ],
        TASK_RUNS,
    )
    got = {r["run_id"]: r for r in reports.dag_run_durations(runs).collect()}
    assert got["r1"]["succeeded"] is True and got["r1"]["task_count"] == 2
    assert got["r1"]["duration_seconds"] == 1800.0
    assert got["r2"]["succeeded"] is False and got["r2"]["duration_seconds"] is None
    failures = {r["dag_id"]: r for r in reports.task_failure_rate(runs).collect()}
    assert failures["d"]["tries"] == 4 and failures["d"]["failed_tries"] == 1
