"""Stateful streaming operators on small in-order streams built by the tests."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from parcelhouse.plans.warehouse import apply_defaults
from parcelhouse.schemas import ODS_ORDERS, ORDER_SOURCE
from parcelhouse.session import new_warehouse
from parcelhouse.streaming.operators import dedupe_in_flight, distinct_counts_stream, hourly_counts_stream

UTC = timezone.utc


def _land(spark, wh, rows, schema, name):
    path = wh.path("landing", name)
    for i, chunk in enumerate(rows):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(path)
    return path


def _drain(stream, mode, wh, name):
    q = (
        stream.writeStream.outputMode(mode)
        .format("memory")
        .queryName(name)
        .option("checkpointLocation", wh.path("checkpoints", name))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def t(h, m=0):
    return datetime(2024, 1, 1, h, m, tzinfo=UTC)


SCHEMA = "event_id string, event_type string, ts timestamp"


def test_dedupe_in_flight_drops_close_copies(spark):
    wh = new_warehouse(spark, "dedupe_op")
    # Made-up ids: a copy of e1 two minutes later, another after the watermark has
    # moved past the first copy's delay; expired state is evicted at the end of the
    # batch after the watermark moves, so the late copy comes one batch later.
    path = _land(
        spark, wh,
        [
            [("e1", "a", t(10)), ("e2", "a", t(10, 1))],
            [("e1", "a", t(10, 2)), ("e3", "a", t(11))],
            [("e4", "a", t(11, 5))],
            [("e1", "a", t(11, 30))],
        ],
        SCHEMA, "dedupe",
    )
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(path)
    _drain(dedupe_in_flight(stream, ["event_id"], "ts", "10 minutes"), "append", wh, "dedupe_out")
    kept = sorted((r.event_id, r.ts.hour, r.ts.minute) for r in spark.table("dedupe_out").collect())
    assert kept == [("e1", 10, 0), ("e1", 11, 30), ("e2", 10, 1), ("e3", 11, 0), ("e4", 11, 5)]


def test_hourly_counts_stream_equals_batch(spark):
    wh = new_warehouse(spark, "counts_op")
    batches = [
        [("e1", "a", t(10)), ("e2", "b", t(10, 30))],
        [("e3", "a", t(10, 45)), ("e4", "a", t(11, 5))],
    ]
    path = _land(spark, wh, batches, SCHEMA, "counts")
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(path)
    _drain(hourly_counts_stream(stream, "ts", ["event_type"]), "complete", wh, "counts_out")
    got = sorted((r.hour.hour, r.event_type, r.events_count) for r in spark.table("counts_out").collect())
    assert got == [(10, "a", 2), (10, "b", 1), (11, "a", 1)]


def test_distinct_counts_stream(spark):
    wh = new_warehouse(spark, "distinct_op")
    schema = "src string, ts timestamp"
    path = _land(spark, wh, [[("a", t(10)), ("a", t(10, 5))], [("b", t(10, 6))]], schema, "d")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(path)
    _drain(distinct_counts_stream(stream, "ts", ["src"]), "complete", wh, "distinct_out")
    [row] = spark.table("distinct_out").collect()
    assert (row.rows, row.distinct_src) == (3, 2)


def test_apply_defaults_fills_only_absent_columns(spark):
    df = spark.createDataFrame([("o1", None, None, None, t(1))], ORDER_SOURCE).withColumn(
        "is_valid", F.lit(None).cast("boolean")
    )
    out = apply_defaults(
        df, ODS_ORDERS.schema, {"load_timestamp": F.lit(t(2)), "is_valid": F.lit(True)}
    ).first()
    assert out["is_valid"] is None and out["load_timestamp"].hour == 2
