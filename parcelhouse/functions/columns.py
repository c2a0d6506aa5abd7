"""Scalar and aggregate column expressions.

All are compositions of built-in functions, so they stay inside whole-stage code
generation.  Times are assumed to be in a UTC session (see ``session.configure``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UUID in 8-4-4-4-12 hexadecimal form, either case; \z anchors at the very end so a
# trailing newline does not pass.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_uuid(c: Column | str) -> Column:
    """True when the text is a UUID in 8-4-4-4-12 hex form (NULL stays NULL)."""
    return _col(c).rlike(UUID_PATTERN)


def hour_start(c: Column | str) -> Column:
    """Start of the UTC hour holding the timestamp."""
    return F.date_trunc("hour", _col(c))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of the timestamp."""
    return F.to_date(_col(c))


def month_key(c: Column | str) -> Column:
    """Integer yyyymm of the timestamp, the month partition key."""
    t = _col(c)
    return (F.year(t) * 100 + F.month(t)).cast("int")


def to_millis(c: Column | str) -> Column:
    """Drop the digits below a millisecond."""
    return F.date_trunc("millisecond", _col(c))


def micros_between(end: Column | str, start: Column | str) -> Column:
    """Whole microseconds from start to end; negative when end is earlier."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def seconds_between(end: Column | str, start: Column | str) -> Column:
    """Fractional seconds from start to end, as a double."""
    return micros_between(end, start) / F.lit(1_000_000.0)


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values as a double, from an exact sum (NULL when none).

    The sum of a decimal or integer column is exact; dividing once at the end avoids
    the six-digit rounding of Spark's decimal ``avg``.
    """
    x = _col(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x))


def mean_seconds(micros: Column | str) -> Column:
    """Mean of whole-microsecond durations, in fractional seconds (NULL when none)."""
    x = _col(micros)
    return F.try_divide(F.sum(x).cast("double"), F.count(x) * F.lit(1_000_000.0))


def truncated_mean(total: str, count: str, precision: int = 10) -> Column:
    """total / count cut toward zero to two decimal places, as decimal(precision, 2).

    Takes the names of an exact decimal sum and a count.  Works in whole cents with
    integral division (``div`` truncates toward zero), so nothing is rounded on the
    way; NULL when count is zero or NULL.
    """
    cents = F.expr(f"CAST({total} * 100 AS DECIMAL(38,0)) div NULLIF({count}, 0)")
    return (cents.cast("decimal(38,0)") * F.lit(0.01).cast("decimal(3,2)")).cast(
        f"decimal({precision},2)"
    )
