"""Row validation against the declared rules of a table.

Every input row is kept.  ``reason`` lists the broken rules as comma-separated codes in
a fixed order, NULL when none; ``is_valid`` is true exactly when ``reason`` is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelhouse.functions.columns import is_uuid


def with_verdict(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``is_valid`` and ``reason`` from (code, broken-when) rules, in their order.

    A rule whose condition is NULL counts as kept.
    """
    codes = [F.when(broken, F.lit(code)) for code, broken in rules]
    reason = F.concat_ws(",", *codes)
    reason = F.when(reason != "", reason)
    return df.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())


def delivery_rules() -> list[tuple[str, Column]]:
    """Rules of the delivery feed."""
    return [
        ("bad_pipeline_id", F.col("pipeline_id").isNull() | ~is_uuid("pipeline_id")),
        ("bad_performer_id", F.col("performer_id").isNotNull() & ~is_uuid("performer_id")),
        ("negative_cost", F.col("cost") < 0),
        ("release_before_assign", F.col("released_at") < F.col("assigned_at")),
    ]


def validate_deliveries(updates: DataFrame) -> DataFrame:
    """One row per feed row: pipeline_id, updated_at, is_valid, reason."""
    return with_verdict(updates, delivery_rules()).select(
        "pipeline_id", "updated_at", "is_valid", "reason"
    )


def order_change_rules() -> list[tuple[str, Column]]:
    """Rules of the order change log, as the replica declares them."""
    op = F.col("op")
    keyed = op.isin("I", "U", "D")
    imaged = op.isin("I", "U")
    bad_address = (
        F.col("source_address_id").isNull()
        | ~is_uuid("source_address_id")
        | F.col("target_address_id").isNull()
        | ~is_uuid("target_address_id")
    )
    return [
        ("bad_op", op.isNull() | ~op.isin("I", "U", "D", "T")),
        ("bad_id", keyed & (F.col("id").isNull() | ~is_uuid("id"))),
        ("bad_address", imaged & bad_address),
        ("missing_registered_at", imaged & F.col("registered_at").isNull()),
    ]


def validate_order_changes(changes: DataFrame) -> DataFrame:
    """One row per change row: seq, op, is_valid, reason."""
    return with_verdict(changes, order_change_rules()).select(
        "seq", "op", "is_valid", "reason"
    )
