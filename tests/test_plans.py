"""Physical plans: top-k without a full sort, filters pushed into scans, no Python in
the plans, and map-side partial aggregation for latest-row selection."""

import re

import pytest
from pyspark.sql import functions as F

from parcelhouse.plans import deliveries, events, orders, sales, tasks


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_popular_routes_is_top_k(spark, sf001):
    p = plan(orders.popular_routes(spark, sf001))
    assert "TakeOrderedAndProject" in p


@pytest.mark.parametrize(
    "job",
    [
        deliveries.courier_efficiency,
        deliveries.hourly_deliveries,
        events.hourly_events,
        events.daily_active_users,
        orders.hourly_orders,
        orders.replica_change_apply,
        sales.hourly_sales,
        sales.product_hourly_sales,
        tasks.dag_run_durations,
    ],
)
def test_no_python_in_plan(spark, sf001, job):
    p = plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in p


def test_current_state_combines_before_shuffle(spark, sf001):
    p = plan(deliveries.hourly_deliveries(spark, sf001))
    # The latest-row aggregate runs partially before its shuffle.
    assert "partial_max" in p


def test_scans_read_only_needed_columns(spark, sf001):
    p = plan(orders.route_counts(spark, sf001))
    assert "ReadSchema: struct<source_address_id:string,target_address_id:string>" in p


def test_topic_filter_is_pushed_down(spark, sf001):
    p = plan(events.hourly_events(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), In(topic, [results])]" in p or "EqualTo(topic,results)" in p


def test_hour_refresh_pushes_time_range_into_scan(spark, sf001):
    from datetime import datetime, timezone

    from parcelhouse.operators.current import current_deliveries
    from parcelhouse.plans.deliveries import ODS_DELIVERIES_STORED, _stamped
    from parcelhouse.session import new_warehouse
    from parcelhouse.sources.tables import read_input, within_hours

    wh = new_warehouse(spark, "plan_hours")
    cur = current_deliveries(read_input(spark, sf001, "delivery_updates"))
    cols = [f.name for f in ODS_DELIVERIES_STORED.schema.fields]
    wh.append_keyed("ods", _stamped(cur, datetime.now(timezone.utc), cols), ODS_DELIVERIES_STORED, 4)
    hours = spark.createDataFrame([(datetime(2025, 1, 10, 5, tzinfo=timezone.utc),)], "hour timestamp")
    scoped = within_hours(wh.read("ods"), "estimated_at", hours)
    p = plan(scoped)
    # The literal range reaches the Parquet scan's data filters (row-group skipping).
    assert re.search(r"DataFilters: \[isnotnull\(estimated_at#\d+\), \(estimated_at#\d+ >= ", p)
    assert re.search(r"estimated_at#\d+ < 2025-01-10 06:00:00", p)
    assert scoped.count() == cur.where(
        F.date_trunc("hour", "estimated_at") == F.lit(datetime(2025, 1, 10, 5, tzinfo=timezone.utc))
    ).count()
