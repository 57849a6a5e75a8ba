"""Numeric guards and derived measures used by the wallet features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400 * 1_000_000


def epoch_time(seconds: Column) -> Column:
    """Epoch seconds (a double, fraction kept to the microsecond) as a timestamp."""
    return F.timestamp_seconds(seconds)


def utc_day(instant: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(_MICROS_PER_DAY)).cast("int"))


def usd_value(amount: Column, price: Column) -> Column:
    """Amount times price, as exported: no token-decimals adjustment."""
    return amount * price


def nan_to_null(c: Column) -> Column:
    """NaN becomes null so that sums, minima and maxima skip it."""
    return F.when(~F.isnan(c), c)


def elapsed_days(first: Column, last: Column) -> Column:
    """Whole 24-hour periods between two instants (calendar midnights do not count)."""
    return F.floor((F.unix_micros(last) - F.unix_micros(first)) / F.lit(_MICROS_PER_DAY)).cast("bigint")


def at_least(c: Column, floor_value: int | float) -> Column:
    """``c`` raised to ``floor_value``; null becomes ``floor_value``."""
    return F.coalesce(F.greatest(c, F.lit(floor_value)), F.lit(floor_value))


def at_most(c: Column, cap: float) -> Column:
    """``c`` capped at ``cap``; no lower bound."""
    return F.least(c, F.lit(cap))


def daily_rate(count: Column, days: Column) -> Column:
    """Count per elapsed day, as a double."""
    return count.cast("double") / days.cast("double")


def net_flow(inflow: Column, outflow: Column) -> Column:
    """Inflow minus outflow (deposits minus redemptions); may be negative."""
    return inflow - outflow


def guarded_ratio(num: Column, den: Column) -> Column:
    """``num / den`` if ``den > 0``; else 1 if ``num > 0``; else 0."""
    return (
        F.when(den > 0, num / den)
        .when(num > 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )


def finite_or_zero(c: Column) -> Column:
    """Infinity, NaN and null become 0."""
    return F.when(
        c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(0.0)
    ).otherwise(c)


def occurred(count: Column) -> Column:
    """1 if ``count > 0`` else 0, as an int."""
    return (count > 0).cast("int")
