"""Hourly and daily rollups, marts and per-key summaries.

Each is one ``groupBy().agg()``; Spark splits it into a partial aggregate before the
shuffle and a final one after it.  Empty groups produce no row; a NULL key forms its
own group.  Money is summed exactly as decimal and divided once at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.columns import (
    exact_mean,
    hour_start,
    mean_seconds,
    micros_between,
    seconds_between,
    truncated_mean,
    utc_date,
)


def hourly_deliveries(deliveries: DataFrame) -> DataFrame:
    """Per hour of cost estimate and courier: count, total and mean cost, completions.

    A completion counts in the hour of the estimate.
    """
    return deliveries.groupBy(
        hour_start("estimated_at").alias("hour"), "performer_id"
    ).agg(
        F.count(F.lit(1)).alias("deliveries_count"),
        F.sum("cost").cast("decimal(38,2)").alias("total_cost"),
        exact_mean("cost").alias("avg_cost"),
        F.count_if(F.col("released_at").isNotNull()).alias("completed_count"),
    )


def hourly_orders(orders: DataFrame) -> DataFrame:
    """Per hour of registration: orders and exact distinct source and target addresses."""
    return orders.groupBy(hour_start("registered_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.countDistinct("source_address_id").alias("unique_source_addresses"),
        F.countDistinct("target_address_id").alias("unique_target_addresses"),
    )


def approx_hourly_orders(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hour: exact order count and HyperLogLog++ estimates of distinct addresses.

    Memory per group is fixed by ``rsd`` rather than by the number of addresses, and
    the sketches merge across partitions, so no exact distinct set is ever shuffled.
    """
    return orders.groupBy(hour_start("registered_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.approx_count_distinct("source_address_id", rsd).alias("approx_source_addresses"),
        F.approx_count_distinct("target_address_id", rsd).alias("approx_target_addresses"),
    )


REACH_PRECISION = 13


def hourly_reach(orders: DataFrame) -> DataFrame:
    """Per hour of registration: orders, and mergeable sketches of their addresses."""
    sketch = lambda c, name: F.hll_sketch_agg(c, REACH_PRECISION).alias(name)
    return orders.where(F.col("registered_at").isNotNull()).groupBy(hour_start("registered_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders_count"), sketch("source_address_id", "sources"), sketch("target_address_id", "targets")
    )


def reach_by_period(hourly: DataFrame) -> DataFrame:
    """Days and months from hourly sketches; an address counts once per period."""
    period = lambda name: F.struct(F.lit(name).alias("period"), F.trunc(utc_date("hour"), name).alias("period_start") if name == "month" else utc_date("hour").alias("period_start"))
    estimate = lambda c, name: F.hll_sketch_estimate(F.hll_union_agg(c)).alias(name)
    periods = hourly.select(F.inline(F.array(period("day"), period("month"))), "orders_count", "sources", "targets")
    return periods.groupBy("period", "period_start").agg(
        F.sum("orders_count").alias("orders_count"), estimate("sources", "approx_source_addresses"), estimate("targets", "approx_target_addresses")
    )


def hourly_events(events: DataFrame) -> DataFrame:
    """Accepted events per hour of event time and exact event type."""
    return events.groupBy(
        hour_start("event_timestamp").alias("hour"), "event_type"
    ).agg(F.count(F.lit(1)).alias("events_count"))


def _sales_measures(amount: str = "amount"):
    return [
        F.count(F.lit(1)).alias("orders_count"),
        F.sum(amount).alias("_total"),
        F.count(amount).alias("_n_amounts"),
    ]


def hourly_sales(orders: DataFrame) -> DataFrame:
    """Per hour of order time: orders, total amount and the mean cut to two places.

    Orders without a time are left out.
    """
    agg = (
        orders.where(F.col("order_datetime").isNotNull())
        .groupBy(hour_start("order_datetime").alias("hour"))
        .agg(*_sales_measures())
    )
    return agg.select(
        "hour",
        "orders_count",
        F.col("_total").cast("decimal(15,2)").alias("total_amount"),
        truncated_mean("_total", "_n_amounts").alias("avg_order_amount"),
    )


def customer_activity(orders: DataFrame) -> DataFrame:
    """Per customer and hour: orders, total spend and the mean cut to two places."""
    agg = (
        orders.where(F.col("order_datetime").isNotNull())
        .groupBy("customer_id", hour_start("order_datetime").alias("hour"))
        .agg(*_sales_measures())
    )
    return agg.select(
        "customer_id",
        "hour",
        "orders_count",
        F.col("_total").cast("decimal(15,2)").alias("total_spent"),
        truncated_mean("_total", "_n_amounts").alias("avg_order_amount"),
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Per UTC day of order time: orders and revenue (sum of non-NULL amounts)."""
    return (
        orders.where(F.col("order_datetime").isNotNull())
        .groupBy(utc_date("order_datetime").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("amount").cast("decimal(18,2)").alias("total_revenue"),
        )
    )


def daily_from_hourly(hourly: DataFrame) -> DataFrame:
    """The daily mart from the hourly one: each day is the sum of its hours."""
    return hourly.groupBy(utc_date("hour").alias("date")).agg(
        F.sum("orders_count").alias("total_orders"),
        F.sum("total_amount").cast("decimal(18,2)").alias("total_revenue"),
    )


def customer_totals(orders: DataFrame) -> DataFrame:
    """Per customer, all time: orders, total spend, first and last order time."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("amount").cast("decimal(25,2)").alias("total_spent"),
        F.min("order_datetime").alias("first_order_at"),
        F.max("order_datetime").alias("last_order_at"),
    )


def product_sales(lines: DataFrame, distinct: bool = False) -> DataFrame:
    """Per product and hour: distinct orders and summed line revenue, refunds included.

    First one row per (product, hour, order), then one per (product, hour): two
    shuffles, each after a map-side partial aggregate.  With ``distinct`` exact
    repeated lines count once: each order's distinct lines are gathered as a set,
    which combines on the map side, so even a group of copies holding a third of all
    rows reaches the shuffle as one entry per task.  A set holds the distinct lines of
    one order and product.
    """
    keys = ["product_id", hour_start("order_datetime").alias("hour"), "order_id"]
    if distinct:
        lines_set = F.collect_set(F.struct("order_datetime", "revenue")).alias("_lines")

        def add(acc, line):
            base = F.coalesce(acc, F.lit(0).cast("decimal(25,2)"))
            total = (base + line["revenue"]).cast("decimal(25,2)")
            return F.when(line["revenue"].isNull(), acc).otherwise(total)

        per_order = lines.groupBy(*keys).agg(lines_set).select(
            "product_id",
            "hour",
            "order_id",
            F.aggregate("_lines", F.lit(None).cast("decimal(25,2)"), add).alias("_rev"),
        )
    else:
        per_order = lines.groupBy(*keys).agg(F.sum("revenue").alias("_rev"))
    return per_order.groupBy("product_id", "hour").agg(
        F.count(F.lit(1)).alias("orders_count"),
        F.sum("_rev").cast("decimal(15,2)").alias("total_revenue"),
    )


def sum_by_key(
    parts: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    count_as: str | None = None,
    drop_zero: bool = True,
) -> DataFrame:
    """Collapse rows with equal keys by summing; drop keys whose sums are all zero.

    Summing partial sums again gives the same result, so the rows of several loads can
    be collapsed in any grouping.  With ``count_as`` the number of rows (or the sum of
    an existing count column of that name) is kept too; it does not count as a measure.
    Partial results meant to be collapsed again should keep their zero rows
    (``drop_zero=False``): a key whose measures cancel within one part still carries
    its row count.
    """
    aggs = [F.sum(m).alias(m) for m in measures]
    if count_as:
        counter = F.sum(count_as) if count_as in parts.columns else F.count(F.lit(1))
        aggs.append(counter.alias(count_as))
    out = parts.groupBy(*keys).agg(*aggs)
    if not drop_zero:
        return out
    nonzero = None
    for m in measures:
        cond = F.coalesce(F.col(m) != 0, F.lit(False))
        nonzero = cond if nonzero is None else (nonzero | cond)
    return out.where(nonzero)


def line_net_revenue(lines: DataFrame) -> DataFrame:
    """Per order and product: net revenue and line count; pairs netting to zero dropped."""
    out = sum_by_key(lines, ["order_id", "product_id"], ["revenue"], count_as="line_count")
    return out.select(
        "order_id",
        "product_id",
        F.col("revenue").cast("decimal(25,2)").alias("net_revenue"),
        "line_count",
    )


def courier_efficiency(deliveries: DataFrame) -> DataFrame:
    """Per courier over completed deliveries: count, mean cost, mean assign-to-release time."""
    done = deliveries.where(F.col("released_at").isNotNull()).withColumn(
        "_us", micros_between("released_at", "assigned_at")
    )
    return done.groupBy("performer_id").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        exact_mean("cost").alias("avg_delivery_cost"),
        mean_seconds("_us").alias("avg_delivery_time_seconds"),
    )


def courier_daily(deliveries: DataFrame) -> DataFrame:
    """Per courier and day of release: completions, mean cost, mean delivery time."""
    done = deliveries.where(F.col("released_at").isNotNull()).withColumn(
        "_us", micros_between("released_at", "assigned_at")
    )
    return done.groupBy("performer_id", utc_date("released_at").alias("date")).agg(
        F.count(F.lit(1)).alias("completed_count"),
        exact_mean("cost").alias("avg_cost"),
        mean_seconds("_us").alias("avg_delivery_seconds"),
    )


def route_counts(orders: DataFrame) -> DataFrame:
    """Orders per directed (source, target) address pair."""
    return orders.groupBy("source_address_id", "target_address_id").agg(
        F.count(F.lit(1)).alias("route_count")
    )


def hours_since_latest(df: DataFrame, time_col: str, as_of: datetime) -> DataFrame:
    """One row: fractional hours from the latest ``time_col`` to ``as_of``; NULL if empty."""
    latest = df.agg(F.max(time_col).alias("_latest"))
    return latest.select(
        (seconds_between(F.lit(as_of).cast("timestamp"), "_latest") / 3600.0).alias(
            "hours_delay"
        )
    )
