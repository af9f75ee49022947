"""Time arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F



def col(c) -> Column:
    """A Column from a Column, a column name or a Python literal."""
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 (fractions dropped)."""
    return F.timestamp_diff("SECOND", epoch(), col(ts))


def epoch_micros(ts) -> Column:
    return F.timestamp_diff("MICROSECOND", epoch(), col(ts))


def from_epoch_seconds(seconds) -> Column:
    return F.timestamp_add("SECOND", col(seconds), epoch())


def from_epoch_micros(micros) -> Column:
    return F.timestamp_add("MICROSECOND", col(micros), epoch())


def add_seconds(ts, seconds) -> Column:
    return F.timestamp_add("SECOND", col(seconds), col(ts))


def floor_ts(ts, step_seconds: int) -> Column:
    """Floor to a multiple of ``step_seconds`` counted from midnight; fractions dropped."""
    secs = epoch_seconds(ts)
    return from_epoch_seconds(F.floor(secs / F.lit(step_seconds)) * F.lit(step_seconds))


def seconds_between(start, end) -> Column:
    """``end - start`` in fractional seconds."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(1e6)


def is_whole_hour(ts) -> Column:
    return epoch_micros(ts) % F.lit(3_600_000_000) == 0


def calendar_columns(ts) -> dict[str, Column]:
    """Hour, minute, Monday-based weekday, day of month, month and cyclic encodings."""
    c = col(ts)
    hour = F.hour(c)
    dow = F.weekday(c)
    two_pi = F.lit(2 * math.pi)
    return {
        "hour": hour,
        "minute": F.minute(c),
        "day_of_week": dow,
        "day_of_month": F.dayofmonth(c),
        "month": F.month(c),
        "is_weekend": dow >= 5,
        "hour_sin": F.sin(two_pi * hour / 24),
        "hour_cos": F.cos(two_pi * hour / 24),
        "dow_sin": F.sin(two_pi * dow / 7),
        "dow_cos": F.cos(two_pi * dow / 7),
    }
