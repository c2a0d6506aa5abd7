"""Current state of keyed feeds: the latest row per key.

A feed may repeat rows and deliver them late, so arrival order means nothing; the
latest row is the one with the greatest version column.  Selection is an aggregate,
``max(struct(version, values...))`` per key, not a window: Spark combines it on the map
side, so a key holding a third of all rows reaches the shuffle as one row per input
partition instead of landing whole in one task.  Ties on the version resolve to the
greatest remaining values, so reruns agree; exact repeats collapse for free.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: str, values: Sequence[str]
) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (a NULL version loses)."""
    packed = F.max(F.struct(F.col(version), *[F.col(v) for v in values])).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in (version, *values)]
    )


def normalized_updates(updates: DataFrame) -> DataFrame:
    """Delivery feed rows with ids lower-cased, so case does not split a delivery."""
    return updates.select(
        F.lower("pipeline_id").alias("pipeline_id"),
        "cost",
        "estimated_at",
        F.lower("performer_id").alias("performer_id"),
        "assigned_at",
        "released_at",
        "updated_at",
    )


def current_deliveries(updates: DataFrame) -> DataFrame:
    """One row per delivery: its latest reported state by ``updated_at``.

    A NULL in the latest row overwrites earlier values: the latest row is taken whole.
    """
    return latest_per_key(
        normalized_updates(updates),
        ["pipeline_id"],
        "updated_at",
        ["cost", "estimated_at", "performer_id", "assigned_at", "released_at"],
    )


def orders_once(purchases: DataFrame) -> DataFrame:
    """One row per retail order: the row with the latest ``order_datetime``.

    Corrections repeat an order id with a later time, so the latest wins; a row with no
    time loses to any row with one.
    """
    return latest_per_key(
        purchases, ["order_id"], "order_datetime", ["amount", "customer_id"]
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows (a redelivered row counts once)."""
    return df.distinct()


def delivery_stage() -> Column:
    """The latest stage a delivery reached: released, assigned, estimated or unknown."""
    return (
        F.when(F.col("released_at").isNotNull(), F.lit("released"))
        .when(F.col("assigned_at").isNotNull(), F.lit("assigned"))
        .when(F.col("estimated_at").isNotNull(), F.lit("estimated"))
        .otherwise(F.lit("unknown"))
    )
