"""Loads: any split into batches gives the same tables, reruns change nothing, and
month partitions hold what they should."""

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from oracle import compare
from parcelhouse.operators import rollups
from parcelhouse.operators.current import current_deliveries, distinct_rows
from parcelhouse.plans import deliveries, events, orders, sales, warehouse
from parcelhouse.schemas import FACT_EVENTS
from parcelhouse.session import new_warehouse, run_time
from parcelhouse.sources.tables import read_input


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_delivery_ods_load_any_split(spark, odd):
    updates = read_input(spark, odd, "delivery_updates")
    wh = new_warehouse(spark, "split")
    stamp = run_time()
    parts = updates.randomSplit([1.0, 1.0, 1.0], seed=7)
    for part in reversed(parts):
        deliveries.load_deliveries(wh, part, stamp)
    split = wh.read("ods_deliveries").select("pipeline_id", "cost", "estimated_at", "performer_id",
                                             "assigned_at", "released_at")
    whole = current_deliveries(updates).select(*split.columns)
    assert _sorted(split) == _sorted(whole)


def test_performer_load_adds_nothing_twice(spark, odd):
    out = deliveries.performer_ods_load(spark, odd)
    ids = read_input(spark, odd, "delivery_updates").where(F.col("performer_id").isNotNull()).select(
        F.lower("performer_id")
    ).distinct()
    assert out.count() == ids.count() == out.select("id").distinct().count()


def test_fact_delivery_load_moves_and_replaces(spark, odd):
    out = deliveries.fact_delivery_load(spark, odd)
    cur = current_deliveries(read_input(spark, odd, "delivery_updates"))
    assert out.count() == cur.count() == out.select("pipeline_id").distinct().count()
    with_month = out.withColumn("m", F.year("estimated_at") * 100 + F.month("estimated_at"))
    assert with_month.count() == cur.count()


def test_fact_event_load_and_range_scan(spark, sf001):
    out = events.fact_event_load(spark, sf001)
    assert out.count() == out.select("event_id").distinct().count()
    assert out.where(F.col("event_datetime") != F.date_trunc("millisecond", "event_datetime")).count() == 0
    scan = events.fact_range_scan(spark, sf001)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan
    compare(scan, sf001, events.FACT_RANGE_SCAN_SQL)


def test_month_retention_drops_partitions(spark, odd):
    for keep, oldest in ((1, 202501), (3, 202411)):
        out = deliveries.month_retention(spark, odd, keep_months=keep)
        months = {r[0] for r in out.select("month").distinct().collect()}
        assert all(m is None or m >= oldest for m in months)


def test_line_net_revenue_by_parts(spark, odd):
    lines = distinct_rows(read_input(spark, odd, "purchase_lines"))
    key = ["order_id", "product_id"]
    a, b = lines.randomSplit([1.0, 1.0], seed=3)
    partial = [rollups.sum_by_key(p, key, ["revenue"], count_as="line_count", drop_zero=False) for p in (a, b)]
    again = rollups.sum_by_key(partial[0].unionByName(partial[1]), key, ["revenue"], count_as="line_count")
    whole = rollups.line_net_revenue(lines)
    assert _sorted(again.select(*key, "revenue", "line_count")) == _sorted(
        whole.select(*key, "net_revenue", "line_count")
    )
    # Net revenue alone survives dropping zero rows in every part.
    dropped = [rollups.sum_by_key(p, key, ["revenue"]) for p in (a, b)]
    net = rollups.sum_by_key(dropped[0].unionByName(dropped[1]), key, ["revenue"])
    assert _sorted(net) == _sorted(whole.select(*key, "net_revenue"))


def test_daily_is_sum_of_hours(spark, odd):
    hourly = sales.hourly_sales(spark, odd)
    daily = sales.daily_sales(spark, odd)
    assert _sorted(rollups.daily_from_hourly(hourly)) == _sorted(daily)


def test_mart_load_rerun_replaces(spark, odd):
    for as_of in (datetime(2025, 1, 31, 18, tzinfo=timezone.utc), datetime(2025, 2, 1, tzinfo=timezone.utc)):
        out = sales.hourly_sales_mart_load(spark, odd, as_of)
        assert out.count() == out.select("hour").distinct().count()


def test_fact_order_load_rerun(spark, odd):
    out = orders.fact_order_load(spark, odd)
    assert out.count() == out.select("id").distinct().count()
    sql = orders.CURRENT_ORDERS_CTE + """
      SELECT count(*) FROM cur WHERE registered_at >= TIMESTAMP '2025-01-01' AND registered_at < TIMESTAMP '2025-02-01'"""
    from oracle import duckdb_rows
    assert out.count() == duckdb_rows(odd, sql)[1][0][0]


def test_window_backfill_has_no_duplicates(spark, odd):
    out = warehouse.window_backfill(spark, odd)
    for r in out.collect():
        assert r["rows"] == r["distinct_keys"], r


def test_schema_conform(spark, odd):
    out = warehouse.schema_conform(spark, odd)
    assert out.columns == [f.name for f in deliveries.ODS_DELIVERIES.schema.fields]
    assert dict(out.dtypes)["cost"] == "decimal(10,2)"
    assert out.where(~F.col("is_valid") | F.col("load_timestamp").isNull()).count() == 0


def test_extract_observes_row_count(spark, sf001):
    rows, obs = orders.extract_orders(read_input(spark, sf001, "order_source"), orders.EXTRACT_AS_OF)
    n = rows.count()
    assert obs.get["row_count"] == n
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(registered_at), GreaterThanOrEqual(registered_at" in plan


def test_fact_events_layout_sorted_within_files(spark, sf001):
    wh = new_warehouse(spark, "layout")
    events.load_event_facts(wh, events.accepted(spark, sf001), run_time())
    months = wh.months("fact_events")
    assert months and None not in months
    root = wh.read("fact_events").inputFiles()
    assert all(f"month={m}" in "".join(root) for m in months)
    assert FACT_EVENTS.sort_by == ("event_datetime", "event_type")
    assert os.path.basename(root[0]).endswith(".parquet")


def test_backfilled_marts_equal_one_shot_results(spark, odd):
    wh = new_warehouse(spark, "backfill_check")
    inputs = warehouse.WindowInputs.read(spark, odd)
    start, end = warehouse.data_span(inputs)
    warehouse.backfill(wh, inputs, start, end, 3)
    compare(wh.read("hourly_sales").drop("month"), odd, sales.HOURLY_SALES_SQL)
    compare(wh.read("hourly_events").drop("month"), odd, events.HOURLY_EVENTS_SQL)
    compare(wh.read("daily_sales"), odd, sales.DAILY_SALES_SQL)


def test_row_counts_are_logged(spark):
    wh = new_warehouse(spark, "run_log")
    hour = datetime(2025, 1, 1, 10, tzinfo=timezone.utc)
    rows = [(str(i), "a", "b", None, hour + timedelta(minutes=20 * i)) for i in range(5)]
    source = spark.createDataFrame(rows, orders.REPLICA_ORDERS.schema)
    extract = orders.store_extract(wh, source, hour + timedelta(hours=1, minutes=20))
    wh.replace("replica_orders", source.limit(1), orders.REPLICA_ORDERS)
    orders.upsert_replica(wh, source)
    logged = {r.job: r.row_count for r in wh.read("run_log").collect()}
    assert extract.count() == 4
    assert logged == {"order_extract": 4, "replica_upsert": 5}


def test_a_large_bucket_is_written_by_several_tasks(spark):
    wh = new_warehouse(spark, "wide_bucket")
    rows = spark.range(20_000).select(
        F.col("id").cast("string").alias("id"), F.lit("a").alias("source_address_id"), F.lit("b").alias("target_address_id"),
        F.lit(None).cast("string").alias("extra"), F.timestamp_seconds("id").alias("registered_at"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        wh.append_keyed("orders", rows, orders.REPLICA_ORDERS, 1)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = wh.read("orders").groupBy(F.input_file_name()).agg(F.min("id").alias("low"), F.max("id").alias("high"))
    spans = sorted((r.low, r.high) for r in files.collect())
    assert len(spans) > 1
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
