"""Streams applied to keyed tables: the delivery feed, order arrivals and the order
change log.  Each micro-batch is folded into stored state so any split of the input
into batches, arriving in any order and possibly replayed, ends in the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.columns import hour_start, month_key
from parcelhouse.operators.current import current_deliveries, latest_per_key
from parcelhouse.operators.rollups import hourly_deliveries, hourly_orders
from parcelhouse.schemas import (
    HOURLY_DELIVERIES,
    HOURLY_ORDERS,
    ORDER_CHANGES,
    ORDER_COLUMNS,
    REPLICA_ORDERS,
    Layout,
    columns,
)
from parcelhouse.sources.tables import Warehouse, in_months, within_hours

TOUCHED_HOURS = "touched_hours"


def log_touched_hours(
    wh: Warehouse, batch_id: int, hours: DataFrame, table: str = TOUCHED_HOURS
) -> DataFrame:
    """Record the hours a batch touches, once per batch id, and return them.

    Logged before any table is written, so a replay after a crash still refreshes the
    hours the crashed attempt changed, even when the stored state no longer shows them.
    """
    if wh.exists(table):
        logged = wh.read(table).where(F.col("batch_id") == batch_id)
        if logged.limit(1).count() > 0:
            return wh.stage(logged.select("hour"))
    rows = hours.distinct().select(F.lit(batch_id).cast("bigint").alias("batch_id"), "hour")
    if wh.exists(table):
        rows.write.insertInto(wh.name(table))
    else:
        rows.write.format("parquet").mode("overwrite").saveAsTable(wh.name(table))
    return wh.stage(wh.read(table).where(F.col("batch_id") == batch_id).select("hour"))


def replace_hours(
    wh: Warehouse, table: str, fresh: DataFrame, hours: DataFrame, layout: Layout
) -> DataFrame:
    """Replace the rows of the given hours in a stored rollup with ``fresh`` rows."""
    return wh.replace_hours(table, fresh, hours, layout)


@dataclass
class DeliveryRollupPipeline:
    """Keeps the operational deliveries table and the hourly delivery rollup current.

    A delivery counts only in the group of its current state: the hours of a batch's
    deliveries before and after the batch are both recomputed.
    """

    wh: Warehouse
    load_time: datetime

    def process(self, batch: DataFrame, batch_id: int) -> None:
        from parcelhouse.plans.deliveries import ODS_BUCKETS, ODS_DELIVERIES_STORED, load_deliveries

        wh = self.wh
        incoming = wh.stage(current_deliveries(batch))
        hours = incoming.select(hour_start("estimated_at").alias("hour"))
        stored = None
        if wh.exists("ods_deliveries"):
            stored = wh.stage(
                wh.rows_for_keys(
                    "ods_deliveries", ODS_DELIVERIES_STORED, incoming.select("pipeline_id"), ODS_BUCKETS
                )
            )
            hours = hours.unionByName(stored.select(hour_start("estimated_at").alias("hour")))
        logged = log_touched_hours(wh, batch_id, hours)
        after = load_deliveries(wh, batch, self.load_time, incoming=incoming, stored=stored)
        fresh = hourly_deliveries(within_hours(after, "estimated_at", logged))
        replace_hours(wh, "hourly_deliveries", fresh, logged, HOURLY_DELIVERIES)


ARRIVALS = Layout(
    columns(
        "seq bigint, id string, source_address_id string, target_address_id string, "
        "registered_at timestamp"
    ),
    ("seq",),
    "registered_at",
    ("registered_at", "seq"),
)


@dataclass
class OrderArrivalPipeline:
    """Hourly order statistics from inserted orders on the change stream.

    Inserts are appended to an arrivals table (month-partitioned by registration time),
    skipping change rows already stored; the batch's hours are then recomputed from the
    arrivals with exact distinct counts.  A late or back-dated order lands in its own
    hour.  A replay finds its rows stored and recomputes the same hours.
    """

    wh: Warehouse

    def process(self, batch: DataFrame, batch_id: int) -> None:
        wh = self.wh
        inserts = batch.where(F.col("op") == "I").select(
            *[f.name for f in ARRIVALS.schema.fields]
        ).dropDuplicates(["seq"])
        rows = wh.with_month(inserts, ARRIVALS)
        hours = wh.stage(rows.select(hour_start("registered_at").alias("hour")).distinct())
        if wh.exists("order_arrivals"):
            months = rows.select("month").distinct()
            stored = in_months(wh.read("order_arrivals"), months)
            kept = stored
            fresh = rows.join(stored.select("seq"), "seq", "left_anti")
            rows = wh.stage(kept.unionByName(fresh))
        wh.write_months("order_arrivals", rows, ARRIVALS)
        months = hours.select(month_key("hour").alias("month")).distinct()
        arrivals = in_months(wh.read("order_arrivals"), months)
        fresh_rollup = hourly_orders(within_hours(arrivals, "registered_at", hours))
        replace_hours(wh, "hourly_orders", fresh_rollup, hours, HOURLY_ORDERS)


CHANGE_STATE = Layout(
    columns(
        "id string, seq bigint, op string, source_address_id string, target_address_id string, "
        "extra string, registered_at timestamp"
    ),
    ("id",),
)


@dataclass
class ChangeApplyPipeline:
    """Applies order change batches to the replica, in seq order whatever the arrival order.

    Kept state: the last change per id (deletes kept as tombstones) and the seq of the
    last truncate.  A change older than the stored one for its id loses, so a late
    change never undoes a newer one.  The replica is the source snapshot (while no
    truncate happened) overlaid with the images of the last changes after the last
    truncate; per batch only the touched ids' hash buckets are rewritten, and a batch
    holding a new truncate rebuilds the replica from the state.
    """

    wh: Warehouse
    snapshot: DataFrame
    buckets: int = 16

    def seed(self) -> None:
        """Copy the snapshot into the replica."""
        snapshot = self.snapshot.select(*ORDER_COLUMNS)
        self.wh.merge_keyed("replica_orders", REPLICA_ORDERS, snapshot, None, self.buckets)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        wh = self.wh
        changes = batch.select(*[f.name for f in ORDER_CHANGES.fields])
        batch_t = changes.where(F.col("op") == "T").agg(F.max("seq").alias("t")).first()["t"]
        stored_t = None
        if wh.exists("replica_truncate"):
            stored_t = wh.read("replica_truncate").agg(F.max("truncate_seq")).first()[0]
        t = max([x for x in (batch_t, stored_t) if x is not None], default=None)
        live = changes.where(F.col("op").isin("I", "U", "D") & F.col("id").isNotNull())
        if t is not None:
            live = live.where(F.col("seq") > t)
        compacted = latest_per_key(live, ["id"], "seq", ["op", *ORDER_COLUMNS[1:]])
        if wh.exists("change_state"):
            compacted = wh.stage(compacted)
            ids = compacted.select("id")
            stored = wh.rows_for_keys("change_state", CHANGE_STATE, ids, self.buckets)
            compacted = latest_per_key(
                stored.unionByName(compacted.select(*stored.columns)),
                ["id"],
                "seq",
                ["op", *ORDER_COLUMNS[1:]],
            )
        compacted = wh.stage(compacted.select(*[f.name for f in CHANGE_STATE.schema.fields]))
        news = compacted
        if wh.exists("change_state"):
            # A repeated batch brings changes that are stored already.
            news = wh.stage(compacted.join(stored.select("id", "seq"), ["id", "seq"], "left_anti"))
        wh.merge_keyed("change_state", CHANGE_STATE, news, None, self.buckets)
        if batch_t is not None and (stored_t is None or batch_t > stored_t):
            # The replica is rebuilt before the truncate is recorded, so a replay after
            # a crash in between rebuilds it again.
            state = wh.read("change_state").drop("bucket").where(F.col("seq") > t)
            images = state.where(F.col("op") != "D").select(*ORDER_COLUMNS)
            wh.replace_keyed("replica_orders", REPLICA_ORDERS, images, self.buckets)
            wh.replace(
                "replica_truncate",
                wh.spark.createDataFrame([(int(batch_t),)], "truncate_seq bigint"),
                Layout(columns("truncate_seq bigint"), ()),
            )
            return
        current = compacted.where(F.col("seq") > t) if t is not None else compacted
        upserts = current.where(F.col("op") != "D").select(*ORDER_COLUMNS)
        truncated = F.lit(t).isNotNull() & (F.col("seq") <= F.lit(t))
        deletes = compacted.where((F.col("op") == "D") | truncated).select("id")
        wh.merge_keyed("replica_orders", REPLICA_ORDERS, upserts, deletes, self.buckets)
