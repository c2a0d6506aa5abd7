"""Column expressions shared by the operators; all are built-in Spark functions."""

from parcelhouse.functions.columns import (
    exact_mean,
    hour_start,
    is_uuid,
    micros_between,
    month_key,
    seconds_between,
    to_millis,
    truncated_mean,
    utc_date,
)

__all__ = [
    "exact_mean",
    "hour_start",
    "is_uuid",
    "micros_between",
    "month_key",
    "seconds_between",
    "to_millis",
    "truncated_mean",
    "utc_date",
]
