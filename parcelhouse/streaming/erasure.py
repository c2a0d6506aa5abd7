"""Erasing a person's data from the event store."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.columns import hour_start, month_key
from parcelhouse.schemas import FACT_EVENTS
from parcelhouse.sources.tables import Warehouse
from parcelhouse.streaming.events import ODS_EVENTS_STORED, QUARANTINE, refresh_hourly_events


def erase_users(wh: Warehouse, users: Iterable[int]) -> DataFrame:
    """Erase all messages of the given users, and return what was erased per user.

    Stored events go from the facts, the hourly rollup and the keyed table, set-aside
    messages from the quarantine; nothing set aside takes the place of an erased event.  Only
    months, hours and buckets that hold a message of theirs are rewritten.

    The keyed table comes last, because it tells which facts and hours to mend: after a
    crash, a second call finds the rest.  The topic keeps its messages until they expire
    there, so reading it again from the start would bring them back; staged copies in the
    checkpoint folder last as long as that folder's own retention.

    Columns: user_id, erased_events, erased_rejected.  A message that names two of the users
    counts for both; a user without messages has zeros.  Must not run beside ingestion.
    """
    spark = wh.spark
    listed = spark.createDataFrame([(u,) for u in sorted(set(users))], "user_id bigint")
    theirs = F.arrays_overlap("user_ids", F.lit(sorted(set(users))).cast("array<bigint>"))
    events = wh.stage(wh.read("ods_events").where(theirs).select("event_id", "event_timestamp", "user_ids", "bucket"))
    rejected = wh.stage(wh.read("event_quarantine").where(theirs).select("user_ids", "month"))
    held_in = lambda rows, partition: {r[0] for r in rows.select(partition).distinct().collect()}

    if not events.isEmpty():
        hours = wh.stage(events.select(hour_start("event_timestamp").alias("hour")).distinct())
        months = [r.month for r in hours.select(month_key("hour").alias("month")).distinct().collect()]
        wh.delete_from_months("fact_events", FACT_EVENTS, events.select("event_id"), months)
        refresh_hourly_events(wh, hours)
    wh.delete_where("event_quarantine", QUARANTINE, theirs, held_in(rejected, "month"), "month")
    wh.delete_where("ods_events", ODS_EVENTS_STORED, theirs, held_in(events, "bucket"))

    counted = [
        rows.select(F.explode("user_ids").alias("user_id")).groupBy("user_id").agg(F.count("*").alias(name))
        for rows, name in ((events, "erased_events"), (rejected, "erased_rejected"))
    ]
    report = listed.join(counted[0], "user_id", "left").join(counted[1], "user_id", "left")
    return report.fillna(0, ["erased_events", "erased_rejected"])
