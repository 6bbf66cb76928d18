"""Time helpers: literal instants, trailing ranges and bucket starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("minute", "hour", "day", "month")


def ts(value) -> Column:
    """A timestamp literal (UTC session), from text, datetime or an existing column."""
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def minus(instant, amount: int, unit: str) -> Column:
    """``instant - amount unit`` for unit in seconds, minutes, hours, days."""
    return ts(instant) - F.make_dt_interval(
        days=F.lit(amount if unit == "days" else 0), hours=F.lit(amount if unit == "hours" else 0),
        mins=F.lit(amount if unit == "minutes" else 0), secs=F.lit(amount if unit == "seconds" else 0))


def in_closed_range(col: str, start, end) -> Column:
    """start <= col <= end; a None bound is open."""
    c = F.col(col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= ts(start))
    if end is not None:
        cond = cond & (c <= ts(end))
    return cond


def bucket(col: str, grain: str) -> Column:
    """Start of the UTC minute, hour, day or month holding ``col``."""
    if grain not in GRAINS:
        raise ValueError(f"granularity must be one of {GRAINS}, not {grain!r}")
    return F.date_trunc(grain, F.col(col))
