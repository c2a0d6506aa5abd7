"""The layered warehouse load, its backfill, and schema conformance of stored tables.

One call of ``load_window`` carries a ``[start, end)`` window of every input through
all layers in one Spark application:

- the order change log of the window is applied to the replica (seeded from the
  source copy on first use);
- replica orders registered in the window are loaded into the operational store
  (new ids inserted, known ids re-stamped);
- the same orders replace their rows in the month-partitioned order facts, and the
  window's hours of the hourly order rollup are recomputed from the facts;
- topic messages of the window go through event ingestion (keyed events, quarantine,
  event facts, hourly event rollup);
- purchases of the window replace their hours in the hourly sales mart, and the days
  they touch are recomputed in the daily mart from the hourly one.

Every step replaces what it writes, so repeating a window is a retry and widening
it is a backfill; no step appends blindly.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.functions.columns import utc_date
from parcelhouse.operators.current import current_deliveries, orders_once
from parcelhouse.operators.rollups import daily_from_hourly, hourly_orders, hourly_sales
from parcelhouse.plans.orders import load_order_facts, touch_orders
from parcelhouse.plans.sales import hours_left_by_corrections, sales_of_hours
from parcelhouse.schemas import (
    DAILY_SALES,
    FACT_ORDERS,
    HOURLY_ORDERS,
    HOURLY_SALES,
    ODS_DELIVERIES,
    ODS_ORDERS,
    ORDER_COLUMNS,
)
from parcelhouse.session import configure, new_warehouse
from parcelhouse.sources.tables import Warehouse, read_input, within_hours
from parcelhouse.streaming.events import EventPipeline
from parcelhouse.streaming.tables import ChangeApplyPipeline, replace_hours


@dataclass
class WindowInputs:
    """The raw inputs of the layered load."""

    order_source: DataFrame
    order_changes: DataFrame
    event_messages: DataFrame
    purchases: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "WindowInputs":
        return cls(
            read_input(spark, base_dir, "order_source"),
            read_input(spark, base_dir, "order_changes"),
            read_input(spark, base_dir, "event_messages"),
            read_input(spark, base_dir, "purchases"),
        )


def _between(c: str, start: datetime, end: datetime) -> Column:
    return (F.col(c) >= F.lit(start)) & (F.col(c) < F.lit(end))


def window_id(start: datetime, end: datetime) -> int:
    """A number naming the window, used to make retries of it idempotent."""
    return int(start.timestamp()) * 10_000_000 + int((end - start).total_seconds())


def hours_between(wh: Warehouse, start: datetime, end: datetime) -> DataFrame:
    """Every hour that the window touches, so that hours left empty are replaced too."""
    last = F.lit(end) - F.expr("INTERVAL 1 MICROSECOND")
    hours = F.sequence(F.date_trunc("hour", F.lit(start)), last, F.expr("INTERVAL 1 HOUR"))
    return wh.stage(wh.spark.range(1).select(F.explode(hours).alias("hour")))


def load_window(wh: Warehouse, inputs: WindowInputs, start: datetime, end: datetime) -> DataFrame:
    """Carry one window through every layer; returns rows per table afterwards.

    The window's end is its load time.
    """
    batch_id = window_id(start, end)
    stamp = end

    # Replica: apply the window's changes in seq order.
    changes = ChangeApplyPipeline(wh, inputs.order_source)
    if not wh.exists("replica_orders"):
        changes.seed()
    changes.process(inputs.order_changes.where(_between("changed_at", start, end)), batch_id)
    replica = wh.read("replica_orders").select(*ORDER_COLUMNS)

    # Operational store: orders registered in the window.
    touch_orders(wh, replica.where(_between("registered_at", start, end)), stamp)

    # Order facts and the hourly order rollup of the window's hours.
    load_order_facts(wh, wh.read("ods_orders").drop("bucket"), start, end, stamp)
    hours = hours_between(wh, start, end)
    facts = within_hours(wh.read("fact_orders"), "registered_at", hours)
    replace_hours(wh, "hourly_orders", hourly_orders(facts), hours, HOURLY_ORDERS)

    # Events of the window, by message time.
    messages = inputs.event_messages.where(
        (F.col("topic") == "results") & _between("timestamp", start, end)
    )
    EventPipeline(wh, stamp).process(messages, batch_id)

    # Marts: hourly sales of the window, then the days those hours fall in.
    # The latest row of an order counts, so rows before the window need not be read.
    first = F.date_trunc("hour", F.lit(start))
    orders = orders_once(inputs.purchases.where(F.col("order_datetime") >= first))
    recent = within_hours(orders, "order_datetime", hours)
    sales = hourly_sales(recent)
    if wh.exists("hourly_sales"):
        # Corrected orders leave the hours in which earlier windows counted them.
        left = hours_left_by_corrections(wh, inputs.purchases, start.replace(minute=0, second=0, microsecond=0))
        sales = sales.unionByName(sales_of_hours(inputs.purchases, left))
        hours = wh.stage(hours.union(left))
    replace_hours(wh, "hourly_sales", sales, hours, HOURLY_SALES)
    days = hours.select(utc_date("hour").alias("date")).distinct()
    hourly = wh.read("hourly_sales")
    daily = daily_from_hourly(hourly.join(days, utc_date(hourly["hour"]) == days["date"], "left_semi"))
    if wh.exists("daily_sales"):
        kept = wh.read("daily_sales").join(days, "date", "left_anti")
        daily = kept.unionByName(daily.select(*kept.columns))
    wh.replace("daily_sales", daily, DAILY_SALES)
    return table_counts(wh)


LAYER_TABLES = (
    ("replica_orders", "id"),
    ("ods_orders", "id"),
    ("fact_orders", "id"),
    ("hourly_orders", "hour"),
    ("ods_events", "event_id"),
    ("event_quarantine", None),
    ("fact_events", "event_id"),
    ("hourly_events", None),
    ("hourly_sales", "hour"),
    ("daily_sales", "date"),
)


def table_counts(wh: Warehouse) -> DataFrame:
    """Rows and distinct keys per warehouse table; equal counts mean no duplicates."""
    parts = []
    for table, key in LAYER_TABLES:
        if not wh.exists(table):
            continue
        t = wh.read(table)
        distinct = F.countDistinct(key) if key else F.count(F.lit(1))
        parts.append(
            t.agg(F.count(F.lit(1)).alias("rows"), distinct.alias("distinct_keys")).select(
                F.lit(table).alias("table_name"), "rows", "distinct_keys"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


WINDOW_START = datetime(2025, 1, 20, tzinfo=timezone.utc)
WINDOW_END = datetime(2025, 1, 21, tzinfo=timezone.utc)


def warehouse_window_load(
    spark: SparkSession, base_dir: str, start: datetime = WINDOW_START, end: datetime = WINDOW_END
) -> DataFrame:
    """One window carried through replica, operational store, facts, rollups and marts."""
    configure(spark)
    wh = new_warehouse(spark, "window")
    return load_window(wh, WindowInputs.read(spark, base_dir), start, end)


def data_span(inputs: WindowInputs) -> tuple[datetime, datetime]:
    """Whole UTC days covering every time in the inputs."""
    bounds = [
        inputs.order_source.agg(F.min("registered_at"), F.max("registered_at")),
        inputs.order_changes.agg(F.min("changed_at"), F.max("changed_at")),
        inputs.event_messages.agg(F.min("timestamp"), F.max("timestamp")),
        inputs.purchases.agg(F.min("order_datetime"), F.max("order_datetime")),
    ]
    lo_hi = bounds[0]
    for b in bounds[1:]:
        lo_hi = lo_hi.union(b)
    row = lo_hi.agg(F.min(F.col(lo_hi.columns[0])), F.max(F.col(lo_hi.columns[1]))).first()
    lo = row[0].astimezone(timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
    hi = row[1].astimezone(timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
    return lo, hi + timedelta(days=1)


def backfill(
    wh: Warehouse, inputs: WindowInputs, start: datetime, end: datetime, windows: int
) -> DataFrame:
    """Load ``[start, end)`` as consecutive windows of whole days, in time order."""
    days = max(1, (end - start).days)
    step = max(1, -(-days // windows))
    t = start
    out = None
    while t < end:
        nxt = min(end, t + timedelta(days=step))
        out = load_window(wh, inputs, t, nxt)
        t = nxt
    return out


def window_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild all history in a few windows, then repeat the last one and a wider one.

    The tables afterwards hold each key once: repeated and overlapping windows replace
    rows rather than adding them.
    """
    configure(spark)
    wh = new_warehouse(spark, "backfill")
    inputs = WindowInputs.read(spark, base_dir)
    start, end = data_span(inputs)
    backfill(wh, inputs, start, end, 3)
    middle = start + (end - start) / 2
    load_window(wh, inputs, middle, end)
    return load_window(wh, inputs, middle, end)


# -- schema conformance -----------------------------------------------------------------


def apply_defaults(df: DataFrame, target, defaults: dict[str, Column]) -> DataFrame:
    """Fill the columns of ``target`` that ``df`` lacks from ``defaults``.

    Only absent columns are filled; an explicit NULL in a present column stays NULL.
    """
    missing = {
        f.name: defaults[f.name].cast(f.dataType)
        for f in target.fields
        if f.name not in df.columns and f.name in defaults
    }
    return df.withColumns(missing) if missing else df


def conform_schema(df: DataFrame, target, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Bring rows to a declared schema: keep and cast its columns, add missing ones from
    ``defaults`` (NULL otherwise), drop the rest, and order them as declared."""
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in target.fields:
        source = F.col(field.name) if field.name in present else defaults.get(field.name, F.lit(None))
        cols.append(source.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def schema_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store operational tables under an older layout, then conform them to the
    declared schemas in place.

    The older layout has columns in another order, an obsolete column, cost as a
    double and neither a load time nor a validity flag.  Conforming casts cost back to
    decimal(10,2), adds ``load_timestamp`` (the conform run's time) and ``is_valid``
    (true), drops the obsolete column and orders columns as declared.
    """
    configure(spark)
    wh = new_warehouse(spark, "conform")
    stamp = datetime.now(timezone.utc)
    old_orders = read_input(spark, base_dir, "order_source").select(
        "registered_at", "id", "extra", "target_address_id", "source_address_id",
        F.lit("v1").alias("schema_version"),
    )
    old_deliveries = current_deliveries(read_input(spark, base_dir, "delivery_updates")).select(
        "released_at", "pipeline_id", F.col("cost").cast("double").alias("cost"),
        "performer_id", "estimated_at", "assigned_at", F.lit("v1").alias("schema_version"),
    )
    old_orders.write.format("parquet").saveAsTable(wh.name("ods_orders"))
    old_deliveries.write.format("parquet").saveAsTable(wh.name("ods_deliveries"))
    defaults = {"load_timestamp": F.lit(stamp).cast("timestamp"), "is_valid": F.lit(True)}
    for table, layout in (("ods_orders", ODS_ORDERS), ("ods_deliveries", ODS_DELIVERIES)):
        conformed = wh.stage(conform_schema(wh.read(table), layout.schema, defaults))
        conformed.write.format("parquet").mode("overwrite").saveAsTable(wh.name(table))
    return wh.read("ods_deliveries")


