"""Stateful streaming operators built on Spark's own state store.

These suit feeds that arrive roughly in event-time order.  Both keep state bounded by
a watermark; rows older than the watermark are dropped by Spark, so jobs that must
count every late row use the ``foreachBatch`` pipelines instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_in_flight(
    stream: DataFrame, keys: Sequence[str], time_col: str, delay: str = "10 minutes"
) -> DataFrame:
    """Drop copies of a key that arrive within ``delay`` of the first one kept.

    State per key lives until the watermark passes its time plus ``delay``, so memory
    follows the rate of distinct keys within the delay, not the history.
    """
    return stream.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(list(keys))


def hourly_counts_stream(
    stream: DataFrame, time_col: str, group_cols: Sequence[str], lateness: str = "1 day"
) -> DataFrame:
    """Counts per one-hour tumbling window and group, kept current as rows arrive.

    Run in ``update`` mode; a window's state is dropped once the watermark (the latest
    time seen minus ``lateness``) passes its end.
    """
    return (
        stream.withWatermark(time_col, lateness)
        .groupBy(F.window(time_col, "1 hour").alias("window"), *group_cols)
        .agg(F.count(F.lit(1)).alias("events_count"))
        .select(F.col("window.start").alias("hour"), *group_cols, "events_count")
    )


def distinct_counts_stream(
    stream: DataFrame, time_col: str, distinct_cols: Sequence[str], lateness: str = "1 day"
) -> DataFrame:
    """Per hour: rows and exact distinct counts of the given columns, on a stream.

    Streaming aggregation rejects ``count(DISTINCT ...)``; the set of values per hour
    is kept instead, so state grows with the distinct values of an open hour.
    """
    return (
        stream.withWatermark(time_col, lateness)
        .groupBy(F.window(time_col, "1 hour").alias("window"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.size(F.collect_set(c)).cast("bigint").alias(f"distinct_{c}") for c in distinct_cols],
        )
        .withColumn("hour", F.col("window.start"))
        .drop("window")
    )
