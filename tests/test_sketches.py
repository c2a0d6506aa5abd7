"""Approximate reports stay within their stated error against exact brute force."""

import pytest
from pyspark.sql import functions as F

from parcelhouse.plans import deliveries, orders
from parcelhouse.operators import reports, rollups
from parcelhouse.operators.current import current_deliveries
from parcelhouse.session import new_warehouse
from parcelhouse.sources.tables import read_input


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_approx_hourly_addresses_error(spark, request, tables):
    base = request.getfixturevalue(tables)
    approx = {r["hour"]: r for r in orders.approx_hourly_addresses(spark, base).collect()}
    exact = {r["hour"]: r for r in orders.hourly_orders(spark, base).collect()}
    assert approx.keys() == exact.keys()
    for kind in ("source", "target"):
        errors = [
            abs(approx[h][f"approx_{kind}_addresses"] - exact[h][f"unique_{kind}_addresses"])
            / exact[h][f"unique_{kind}_addresses"]
            for h in exact
        ]
        assert max(errors) <= 0.15
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(approx[h]["orders_count"] == exact[h]["orders_count"] for h in exact)


def _route_error_check(spark, base):
    src = read_input(spark, base, "order_source")
    n = src.count()
    exact = {
        (r[0], r[1]): r[2]
        for r in src.groupBy("source_address_id", "target_address_id").count().collect()
    }
    got = reports.approx_popular_routes(src, 10).collect()
    assert 0 < len(got) <= 10
    for r in got:
        assert abs(r["est_count"] - exact[(r["source_address_id"], r["target_address_id"])]) <= 0.001 * n
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    listed = {(r["source_address_id"], r["target_address_id"]) for r in got}
    for route, c in exact.items():
        if c > tenth + 0.002 * n:
            assert route in listed


def test_approx_popular_routes_error(spark, sf001, odd):
    _route_error_check(spark, sf001)
    _route_error_check(spark, odd)


def test_approx_routes_split_ids_back_exactly(spark):
    # Made-up ids holding the separator and digits, to check the packing round trip.
    df = spark.createDataFrame(
        [("12:ab", "c:d"), ("12:ab", "c:d"), ("x", "")], "source_address_id string, target_address_id string"
    )
    got = {(r[0], r[1], r[2]) for r in reports.approx_popular_routes(df).collect()}
    assert got == {("12:ab", "c:d", 2), ("x", "", 1)}


def test_delivery_time_quantiles_rank_error(spark, sf001):
    cur = current_deliveries(read_input(spark, sf001, "delivery_updates"))
    timed = cur.where(F.col("released_at").isNotNull() & F.col("assigned_at").isNotNull()).select(
        F.to_date("released_at").alias("date"),
        ((F.unix_micros("released_at") - F.unix_micros("assigned_at")) / 1e6).alias("s"),
    )
    by_day = {}
    for r in timed.collect():
        by_day.setdefault(r["date"], []).append(r["s"])
    for row in deliveries.delivery_time_quantiles(spark, sf001).collect():
        times = sorted(by_day[row["date"]])
        n = len(times)
        assert row["deliveries_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            below = sum(x < row[col] for x in times)
            upto = sum(x <= row[col] for x in times)
            target = q * n
            assert below - 0.01 * n <= target <= upto + 0.01 * n


def test_address_reach_from_batches(spark, sf001):
    """Days and months stay within the stated error however the orders are split up."""
    orders_in = read_input(spark, sf001, "order_source")
    wh = new_warehouse(spark, "reach")
    for part in range(3):
        orders.store_hourly_reach(wh, orders_in.where(F.pmod(F.xxhash64("id"), F.lit(3)) == part))
    got = {(r.period, r.period_start): r for r in rollups.reach_by_period(wh.read("hourly_reach")).collect()}
    day = F.to_date("registered_at")
    exact = [r for p, start in (("day", day), ("month", F.trunc(day, "month"))) for r in orders_in.groupBy(F.lit(p).alias("p"), start.alias("s")).agg(
        F.count("*").alias("n"), F.countDistinct("source_address_id").alias("a"), F.countDistinct("target_address_id").alias("b")).collect()]
    assert len(exact) == len(got)
    errors = []
    for r in exact:
        out = got[r.p, r.s]
        assert out.orders_count == r.n
        errors += [abs(out.approx_source_addresses - r.a) / r.a, abs(out.approx_target_addresses - r.b) / r.b]
    assert max(errors) < 0.15 and sum(e < 0.05 for e in errors) >= 0.95 * len(errors)
