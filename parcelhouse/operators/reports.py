"""Reports over the warehouse: rankings, dashboard series, delivery service levels,
event mixes and scheduler health.

Orderings always end in the grouping keys so results repeat exactly.  Top-k reports
end in ``orderBy().limit()``, which Spark runs as a per-partition top-k followed by a
merge of k rows per partition (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Context, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelhouse.functions.columns import (
    hour_start,
    micros_between,
    mean_seconds,
    seconds_between,
    utc_date,
)
from parcelhouse.operators.current import delivery_stage
from parcelhouse.operators.events import has_key, payload_field_kind
from parcelhouse.operators.ranking import global_row_number
from parcelhouse.operators.rollups import courier_efficiency, route_counts


def popular_routes(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest directed routes; ties by source, then target, ascending."""
    return route_counts(orders).orderBy(
        F.desc("route_count"), F.asc("source_address_id"), F.asc("target_address_id")
    ).limit(k)


def route_daily_trend(orders: DataFrame, k: int = 10) -> DataFrame:
    """Per day, orders on each of the k busiest routes of the whole history.

    The top-k set has at most k rows, so it is broadcast to the scan of the orders;
    the daily counts are then one grouped aggregate.
    """
    top = popular_routes(orders, k).withColumn(
        "route_rank",
        F.row_number().over(
            Window.orderBy(F.desc("route_count"), "source_address_id", "target_address_id")
        ).cast("int"),
    ).drop("route_count")
    on_top = orders.join(F.broadcast(top), ["source_address_id", "target_address_id"])
    return on_top.groupBy(
        utc_date("registered_at").alias("date"), "route_rank", "source_address_id", "target_address_id"
    ).agg(F.count(F.lit(1)).alias("orders_count"))


def approx_popular_routes(orders: DataFrame, k: int = 10, tracked: int = 10000) -> DataFrame:
    """The k busiest routes from a frequent-items sketch, in one bounded-memory pass.

    Each task keeps a sketch of at most ``tracked`` items; sketches merge across
    partitions, so memory does not grow with the number of routes.  The estimate of a
    count is within about 3.5 / ``tracked`` of the row count.  The route is packed into
    one string with the source's length in front, so any text splits back exactly.
    """
    packed = F.concat(
        F.length("source_address_id").cast("string"),
        F.lit(":"),
        F.col("source_address_id"),
        F.col("target_address_id"),
    )
    sketch = orders.select(
        F.call_function("approx_top_k", packed, F.lit(k), F.lit(tracked)).alias("top")
    )
    items = sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("_packed"), F.col("t.count").alias("est_count")
    )
    length = F.substring_index("_packed", ":", 1)
    body = F.expr("substring(_packed, length(substring_index(_packed, ':', 1)) + 2)")
    return items.select(
        F.substring(body, F.lit(1), length.cast("int")).alias("source_address_id"),
        F.substring(body, length.cast("int") + 1, F.length(body)).alias("target_address_id"),
        F.col("est_count").cast("bigint").alias("est_count"),
    )


def courier_ranking(deliveries: DataFrame) -> DataFrame:
    """Couriers from fastest to slowest mean delivery time; NULL times and courier last."""
    eff = courier_efficiency(deliveries)
    order = [F.asc_nulls_last("avg_delivery_time_seconds"), F.asc_nulls_last("performer_id")]
    ranked = global_row_number(eff, order, "rank")
    return ranked.select(
        "rank", "performer_id", "total_deliveries", "avg_delivery_cost", "avg_delivery_time_seconds"
    ).orderBy("rank")


def since(df: DataFrame, time_col: str, as_of: datetime, span: timedelta) -> DataFrame:
    """Rows at or after ``as_of - span``; inclusive, and with no upper bound."""
    return df.where(F.col(time_col) >= F.lit(as_of - span))


def recent_hourly_orders(hourly: DataFrame, as_of: datetime) -> DataFrame:
    """Hourly order statistics of the last 24 hours by bucket start, in time order."""
    return since(hourly, "hour", as_of, timedelta(hours=24)).orderBy("hour")


def daily_series(daily: DataFrame, measure: str) -> DataFrame:
    """A dashboard series of one daily measure in date order, all history."""
    return daily.select("date", measure).orderBy("date")


def top_products(product_sales: DataFrame, k: int | None = None) -> DataFrame:
    """Products ranked by revenue within each hour; ties by product id, NULL product last."""
    w = Window.partitionBy("hour").orderBy(
        F.desc("total_revenue"), F.asc_nulls_last("product_id")
    )
    ranked = product_sales.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("product_id", "hour", "orders_count", "total_revenue", "rank")


def courier_hourly_load(deliveries: DataFrame, as_of: datetime) -> DataFrame:
    """Per courier and hour: deliveries in progress (assigned, not yet released) at
    any moment of that hour.

    Each delivery counts from the hour of its assignment to that of its release, or to
    ``as_of`` while it is open.  Releases before the assignment are passed over.

    A delivery adds one in its first hour and takes one off after its last, so it is two rows
    however long it is open.  The running sum holds until the courier's next change.
    """
    end = F.coalesce("released_at", F.lit(as_of))
    spans = deliveries.withColumn("_end", end).where(F.col("_end") >= F.col("assigned_at"))
    hour = F.expr("INTERVAL 1 HOUR")
    changes = spans.select("performer_id", F.inline(F.array(
        F.struct(hour_start("assigned_at").alias("hour"), F.lit(1).alias("change")),
        F.struct((hour_start("_end") + hour).alias("hour"), F.lit(-1).alias("change")),
    )))
    in_time = Window.partitionBy("performer_id").orderBy("hour")
    runs = changes.groupBy("performer_id", "hour").agg(F.sum("change").alias("change")).select(
        "performer_id", "hour", F.sum("change").over(in_time).alias("active_deliveries"), F.lead("hour").over(in_time).alias("next")
    )
    hours = F.explode(F.sequence("hour", F.col("next") - hour, hour))
    return runs.where(F.col("active_deliveries") > 0).select("performer_id", hours.alias("hour"), "active_deliveries")


def delivery_status_counts(deliveries: DataFrame) -> DataFrame:
    """Current deliveries counted by the latest stage reached."""
    return deliveries.groupBy(delivery_stage().alias("status")).agg(
        F.count(F.lit(1)).alias("deliveries_count")
    )


def _timed(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(
        F.col("released_at").isNotNull() & F.col("assigned_at").isNotNull()
    ).withColumn("_us", micros_between("released_at", "assigned_at"))


def delivery_sla(deliveries: DataFrame, limit_seconds: float = 3600) -> DataFrame:
    """Per day of release: mean delivery time, share over the limit, mean overrun."""
    limit_us = F.lit(int(round(limit_seconds * 1_000_000)))
    t = _timed(deliveries)
    over = F.col("_us") > limit_us
    return t.groupBy(utc_date("released_at").alias("date")).agg(
        F.count(F.lit(1)).alias("deliveries_count"),
        mean_seconds("_us").alias("avg_delivery_seconds"),
        (F.count_if(over) / F.count(F.lit(1))).alias("over_limit_share"),
        mean_seconds(F.when(over, F.col("_us") - limit_us)).alias("avg_overrun_seconds"),
    )


def delivery_time_quantiles(deliveries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day of release: exact count and approximate 50th, 90th, 99th percentile times.

    ``percentile_approx`` keeps a bounded summary per group (rank error 1/accuracy),
    merged across partitions, so no day's times are ever gathered in one place.
    """
    t = _timed(deliveries).withColumn("_s", F.col("_us") / F.lit(1_000_000.0))
    q = F.percentile_approx("_s", [0.5, 0.9, 0.99], accuracy)
    return (
        t.groupBy(utc_date("released_at").alias("date"))
        .agg(F.count(F.lit(1)).alias("deliveries_count"), q.alias("_q"))
        .select(
            "date",
            "deliveries_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def delivery_funnel(deliveries: DataFrame) -> DataFrame:
    """Per day of estimate: deliveries, and the shares later assigned and released."""
    est = deliveries.where(F.col("estimated_at").isNotNull())
    n = F.count(F.lit(1))
    return est.groupBy(utc_date("estimated_at").alias("date")).agg(
        n.alias("estimated_count"),
        (F.count("assigned_at") / n).alias("assigned_share"),
        (F.count("released_at") / n).alias("released_share"),
    )


def event_error_rate(events: DataFrame, error_types: Sequence[str]) -> DataFrame:
    """Per hour: events, those whose type is an error type, and their share."""
    is_error = F.col("event_type").isin(*error_types)
    n = F.count(F.lit(1))
    return events.groupBy(hour_start("event_timestamp").alias("hour")).agg(
        n.alias("events_count"),
        F.count_if(is_error).alias("error_count"),
        (F.count_if(is_error) / n).alias("error_share"),
    )


HISTORY_DAYS = 28
HISTORY_LEAST = 7


def _median(values: Column) -> Column:
    """The median of an array; of an even number of values, the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def error_rate_alerts(events: DataFrame, error_types: Sequence[str], least_errors: int = 5, factor: float = 5) -> DataFrame:
    """Hours whose share of error events stands out from the same hour of the days before.

    What is usual is the median share of up to 28 days, and how much it varies the median
    difference from it, so that past outages barely move either.  Hours with little history
    are left out.
    """
    hours = event_error_rate(events, error_types)
    later = F.transform(F.sequence(F.lit(1), F.lit(HISTORY_DAYS)), lambda d: F.col("hour") + F.make_dt_interval(d))
    history = hours.select(F.explode(later).alias("hour"), "error_share").groupBy("hour").agg(F.collect_list("error_share").alias("past"))
    judged = hours.join(history.where(F.size("past") >= HISTORY_LEAST), "hour").withColumn("usual_share", _median(F.col("past")))
    judged = judged.withColumn("spread", _median(F.transform("past", lambda share: F.abs(share - F.col("usual_share")))))
    above = F.col("error_share") > F.col("usual_share") + factor * F.col("spread")
    return judged.select("hour", "error_share", "usual_share", "spread", ((F.col("error_count") >= least_errors) & above).alias("is_alert"))


def event_type_daily_mix(events: DataFrame) -> DataFrame:
    """Per day and event type: the count and its share of the day's events."""
    per_type = events.groupBy(
        utc_date("event_timestamp").alias("date"), "event_type"
    ).agg(F.count(F.lit(1)).alias("events_count"))
    # The window runs over the per-type summary: a few rows per day.
    day_total = F.sum("events_count").over(Window.partitionBy("date"))
    return per_type.withColumn("share", F.col("events_count") / day_total)


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per day: distinct users (integer ``user_id`` in the payload) and their events."""
    with_user = events.where(F.col("user_id").isNotNull())
    return with_user.groupBy(utc_date("event_timestamp").alias("date")).agg(
        F.countDistinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("events_count"),
    )


def order_conversion_daily(events: DataFrame) -> DataFrame:
    """Per day of order creation: created orders, those delivered at any time, the share.

    ``events`` carries the lower-cased payload ``order_id``.  Both sides are reduced to
    one row per order before they meet, so the join is on distinct orders.
    """
    orders = events.where(F.col("order_id").isNotNull())
    created = (
        orders.where(F.col("event_type") == "order_created")
        .groupBy("order_id")
        .agg(F.min("event_timestamp").alias("_created_at"))
    )
    delivered = (
        orders.where(F.col("event_type") == "order_delivered")
        .select("order_id")
        .distinct()
        .withColumn("_delivered", F.lit(True))
    )
    joined = created.join(delivered, "order_id", "left")
    n = F.count(F.lit(1))
    return joined.groupBy(utc_date("_created_at").alias("date")).agg(
        n.alias("created_orders"),
        F.count("_delivered").alias("delivered_orders"),
        (F.count("_delivered") / n).alias("conversion_share"),
    )


def payload_key_search(events: DataFrame, key: str) -> DataFrame:
    """Events whose payload object has the top-level ``key`` (a JSON null counts)."""
    payload = F.call_function("try_parse_json", F.col("event_data"))
    return events.where(has_key(payload, key)).select(
        "event_id", "event_type", "event_timestamp"
    )


def payload_value_search(events: DataFrame, key: str, value) -> DataFrame:
    """Events whose payload's top-level ``key`` holds the JSON scalar ``value``.

    Numbers compare by numeric value (7 equals 7.0), strings exactly, booleans and null
    by kind.
    """
    payload = F.call_function("try_parse_json", F.col("event_data"))
    kind = payload_field_kind(payload, key)
    path = F.lit("$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']")

    def get(type_name: str):
        return F.call_function("try_variant_get", payload, path, F.lit(type_name))

    if value is None:
        cond = kind == "VOID"
    elif isinstance(value, bool):
        cond = (kind == "BOOLEAN") & (get("boolean") == F.lit(value))
    elif isinstance(value, (int, float)):
        exact = Decimal(str(value))
        floating = kind.rlike("^(FLOAT|DOUBLE)") & (get("double") == F.lit(float(value)))
        whole = kind.rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL)")
        if abs(exact) < 10**20 and exact == exact.quantize(Decimal(1).scaleb(-18), context=Context(prec=60)):
            # Doubles cannot tell neighbouring large integers apart.
            cond = floating | (whole & (get("decimal(38,18)") == F.lit(exact).cast("decimal(38,18)")))
        else:
            cond = floating | (whole & (get("double") == F.lit(float(value))))
    else:
        cond = (kind == "STRING") & (get("string") == F.lit(str(value)))
    return events.where(cond).select("event_id", "event_type", "event_timestamp")


def topic_backlog(messages: DataFrame, loads: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per topic partition and full hour from ``start`` to ``end``: messages not yet loaded.

    A message adds one at its first full hour and takes it off at the first hour by which
    it is loaded, so messages that wait for weeks cost no more than others.
    """
    key = ["topic", "partition", "offset"]
    first, beyond = F.lit(start).cast("timestamp"), F.lit(end + timedelta(hours=1)).cast("timestamp")
    up = lambda t: F.date_trunc("hour", F.col(t) + F.expr("INTERVAL 1 HOUR") - F.expr("INTERVAL 1 MICROSECOND"))
    loaded = loads.groupBy(*key).agg(F.min("load_timestamp").alias("loaded"))
    waits = messages.select(*key, "timestamp").join(loaded, key, "left").select(
        "topic",
        "partition",
        F.greatest(up("timestamp"), first).alias("from"),
        F.least(up("loaded"), beyond).alias("to"),
    )
    step = lambda hour, by: F.struct(F.col(hour).alias("hour"), F.lit(by).alias("step"))
    steps = waits.where(F.col("from") < F.col("to")).select(
        "topic",
        "partition",
        F.inline(F.array(step("from", 1), step("to", -1))),
    )
    changes = steps.groupBy("topic", "partition", "hour").agg(F.sum("step").alias("step"))
    in_time = Window.partitionBy("topic", "partition").orderBy("hour")
    held = changes.select(
        "topic", "partition", "hour", F.sum("step").over(in_time).alias("waiting_count"), F.lead("hour").over(in_time).alias("next")
    ).where("waiting_count > 0")
    hours = F.sequence("hour", F.col("next") - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    return held.select("topic", "partition", F.explode(hours).alias("hour"), "waiting_count")


def first_loads(loads: DataFrame) -> DataFrame:
    """When each message was first handled by the loader."""
    return loads.groupBy("topic", "partition", "offset").agg(F.min("load_timestamp").alias("load_timestamp"))


def ingest_lag(events: DataFrame, loads: DataFrame) -> DataFrame:
    """Per hour of event time: events, those loaded, and the seconds from event to first load.

    Events that still wait count among the events only.  A load time before the event time,
    which clocks that differ can cause, counts as it is.
    """
    us = micros_between("load_timestamp", "event_timestamp")
    return (
        events.join(first_loads(loads), ["topic", "partition", "offset"], "left")
        .withColumn("_us", us)
        .groupBy(hour_start("event_timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("events_count"),
            F.count("_us").alias("loaded_count"),
            mean_seconds("_us").alias("avg_lag_seconds"),
            (F.max("_us") / F.lit(1_000_000.0)).alias("max_lag_seconds"),
        )
    )


def task_durations(task_runs: DataFrame, dag_id: str) -> DataFrame:
    """One row per task try of one job, in execution order, with its duration."""
    return (
        task_runs.where(F.col("dag_id") == dag_id)
        .select(
            "execution_date",
            "task_id",
            "try_number",
            "state",
            seconds_between("end_date", "start_date").alias("duration_seconds"),
        )
        .orderBy("execution_date", "task_id", "try_number")
    )


def dag_run_durations(task_runs: DataFrame) -> DataFrame:
    """Per scheduled run: tasks, first start, last end, wall time and final success.

    A task succeeded when its highest try did.  The last try is found by an aggregate,
    not a window, so a run with very many tries still combines on the map side.
    """
    last_try = task_runs.groupBy("dag_id", "run_id", "task_id").agg(
        F.max(F.struct("try_number", "state")).alias("_last")
    )
    succeeded = last_try.groupBy("dag_id", "run_id").agg(
        F.bool_and(F.col("_last.state") == "success").alias("succeeded")
    )
    runs = task_runs.groupBy("dag_id", "run_id").agg(
        F.min("execution_date").alias("execution_date"),
        F.countDistinct("task_id").alias("task_count"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
        F.bool_or(F.col("end_date").isNull()).alias("_unfinished"),
    )
    return runs.join(succeeded, ["dag_id", "run_id"]).select(
        "dag_id",
        "run_id",
        "execution_date",
        "task_count",
        "first_start",
        "last_end",
        F.when(~F.col("_unfinished"), seconds_between("last_end", "first_start")).alias(
            "duration_seconds"
        ),
        "succeeded",
    )


def task_failure_rate(task_runs: DataFrame) -> DataFrame:
    """Per job and day of execution: task tries, failed tries and the failed share."""
    failed = F.col("state").isin("failed", "upstream_failed")
    n = F.count(F.lit(1))
    return task_runs.groupBy("dag_id", utc_date("execution_date").alias("date")).agg(
        n.alias("tries"),
        F.count_if(failed).alias("failed_tries"),
        (F.count_if(failed) / n).alias("failure_share"),
    )
