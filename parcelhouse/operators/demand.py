"""Orders ahead and orders astray: the demand forecast and the check of a stored copy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK_HOURS = 168
WEEK_SECONDS = WEEK_HOURS * 3600


def forecast_orders(orders: DataFrame, cut: datetime, fade: float = 0.7) -> DataFrame:
    """Expected orders for each hour of the week from ``cut`` on.

    The level, the hours of the day and the days of the week are learned from all orders
    before ``cut``; each week further back weighs ``fade`` times the week after it.
    """
    spark = orders.sparkSession
    at = F.lit(cut).cast("timestamp")
    back = F.floor((F.unix_micros(at) - F.unix_micros("registered_at") - 1) / F.lit(WEEK_SECONDS * 1_000_000))
    past = orders.where(F.col("registered_at") < F.lit(cut)).groupBy(
        F.dayofweek("registered_at").alias("day"), F.hour("registered_at").alias("hour_of_day"), back.alias("back")
    )
    # A row per hour of each past week.
    cells = past.agg(F.count(F.lit(1)).alias("n")).withColumn("weight", F.col("n") * F.pow(F.lit(fade), F.col("back")))
    by_hour = cells.groupBy("hour_of_day").agg(F.sum("weight").alias("of_hour"))
    by_day = cells.groupBy("day").agg(F.sum("weight").alias("of_day"))
    total = cells.agg(F.sum("weight")).scalar()
    weeks = cells.agg((1 - F.pow(F.lit(fade), F.max("back") + 1)) / (1 - fade)).scalar()
    ahead = spark.range(WEEK_HOURS).select(F.timestamp_seconds(F.unix_seconds(at) + F.col("id") * 3600).alias("hour"))
    ahead = ahead.withColumns({"day": F.dayofweek("hour"), "hour_of_day": F.hour("hour")})
    expected = F.col("of_hour") * F.col("of_day") / total / weeks
    joined = ahead.join(by_hour, "hour_of_day", "left").join(by_day, "day", "left")
    return joined.select("hour", F.coalesce(expected, F.lit(0.0)).alias("expected_orders"))


def differences(store: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Keys on which a stored copy differs from its source, and the columns that differ."""
    values = [c for c in store.columns if c != key]
    ours = store.select(key, F.struct(*values).alias("ours"))
    theirs = source.select(key, F.struct(*values).alias("theirs"))
    changed = F.concat_ws(",", *[F.when(~F.col(f"ours.{c}").eqNullSafe(F.col(f"theirs.{c}")), c) for c in values])
    kind = F.when(F.col("ours").isNull(), "missing").when(F.col("theirs").isNull(), "deleted").when(changed != "", "changed")
    compared = ours.join(theirs, key, "full_outer").select(key, kind.alias("difference"), changed.alias("changed_columns"))
    found = compared.where(F.col("difference").isNotNull())
    return found.withColumn("changed_columns", F.when(F.col("difference") == "changed", F.col("changed_columns")))
