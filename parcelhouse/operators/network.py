"""Importance of places in the network of routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelhouse.session import shared_dir

DAMPING = 0.85
# Scores stop changing by more than this share of themselves; what is left to add is of that size.
TOLERANCE = 1e-5


def hub_scores(routes: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Score each address by how likely a parcel that keeps moving on is to be there.

    ``routes`` has one row per trip (source, target).  A parcel follows a trip from where it is
    with probability ``damping``, and else, or where no trip leaves, goes to any address.

    Trips are first counted per route, so a busy route is one row, and addresses are numbered:
    the rounds move numbers, not the addresses' text.  Each round joins routes with the scores
    of their sources, sums them per target before the shuffle, and is written to the checkpoint
    folder, which keeps plans short and survives lost executors.  The driver sees one row per
    round: the score without an outlet, and the largest change.
    """
    shared_dir(routes.sparkSession)
    counted = routes.groupBy("source", "target").agg(F.count("*").alias("trips"))
    ends = counted.select(F.inline(F.array(
        F.struct(F.col("source").alias("address_id"), F.col("trips").alias("leaving")),
        F.struct(F.col("target").alias("address_id"), F.lit(0).cast("bigint").alias("leaving")),
    )))
    addresses = ends.groupBy("address_id").agg(F.sum("leaving").alias("leaving"))
    addresses = addresses.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    total = addresses.count()
    if not total:
        return addresses.select("address_id", F.lit(None).cast("double").alias("score"))
    numbered = counted
    for end in ("source", "target"):
        places = addresses.select(F.col("address_id").alias(end), F.col("place").alias(f"{end}_place"))
        numbered = numbered.join(places, end).drop(end)
    numbered = numbered.checkpoint()
    scores = addresses.select("place", "leaving", F.lit(1.0 / total).alias("score"), F.lit(0.0).alias("before"))
    stuck = F.coalesce(F.sum(F.when(F.col("leaving") == 0, F.col("score"))), F.lit(0.0)).alias("stuck")
    change = F.max(F.abs(F.col("score") - F.col("before")) / F.col("score")).alias("change")
    state = scores.agg(stuck, change).first()
    while state.change > tolerance:
        anywhere = (1 - damping + damping * state.stuck) / total
        sources = scores.where("leaving > 0").select(F.col("place").alias("source_place"), (F.col("score") / F.col("leaving")).alias("each"))
        arriving = numbered.join(sources, "source_place").groupBy(F.col("target_place").alias("place")).agg(
            F.sum(F.col("trips") * F.col("each")).alias("arriving")
        )
        scores = scores.join(arriving, "place", "left").select(
            "place",
            "leaving",
            (F.coalesce("arriving", F.lit(0.0)) * damping + anywhere).alias("score"),
            F.col("score").alias("before"),
        ).checkpoint()
        state = scores.agg(stuck, change).first()
    return addresses.join(scores, "place").select("address_id", "score")
