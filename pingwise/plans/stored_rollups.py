"""Rollups that are stored and kept current by adding events, late ones included.

Each batch of events reads and writes only the days it touches. What exact distinct counts need, the users or
shops seen for each key, is a table beside the totals. A batch that comes again after a stop changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingwise.operators import rollups
from pingwise.sources.versions import VersionedTable

DAY = "store_day"


class Rollup(NamedTuple):
    """How events become rows with ``keys``, ``member`` (what is counted once per key) and ``amount``, and totals become columns."""
    keys: dict[str, tuple[str, Callable[[], Column]]]
    time: str
    member: tuple[str, str] | None
    amount: str
    columns: dict[str, Callable[[], Column]]
    only: Callable[[DataFrame], DataFrame] = lambda events: events


def _hour() -> Column:
    return F.date_trunc("hour", "event_time")


ROLLUPS = {
    "shop_visits_hourly": Rollup(
        {"shop_id": ("string", lambda: F.col("poi_name")), "hour": ("timestamp", _hour)}, "hour", ("bigint", "user_id"), "poi_range",
        {"visits": lambda: F.col("events"), "unique_visitors": lambda: F.col("members"), "avg_distance": lambda: F.col("total") / F.col("events")},
        rollups.with_shop),
    "user_activity_daily": Rollup(
        {"user_id": ("bigint", lambda: F.col("user_id")), "day": ("date", lambda: F.to_date("event_time"))}, "day", ("string", "poi_name"), "poi_range",
        {"total_events": lambda: F.col("events"), "unique_shops": lambda: F.col("members"), "total_distance": lambda: F.col("total")}),
    "location_heatmap_hourly": Rollup(
        {"hour": ("timestamp", _hour), "lat_bucket": ("double", lambda: rollups.heat_bucket("latitude")),
         "lon_bucket": ("double", lambda: rollups.heat_bucket("longitude"))}, "hour", None, "poi_range",
        {"activity_count": lambda: F.col("events")}),
}


class StoredRollup:
    """One of ``ROLLUPS`` in the folder ``path``."""

    def __init__(self, spark: SparkSession, name: str, path: str):
        self.rollup = ROLLUPS[name]
        self.keys = list(self.rollup.keys)
        keys = ", ".join(f"{k} {kind}" for k, (kind, _) in self.rollup.keys.items())
        self.totals = VersionedTable(spark, os.path.join(path, "totals"), T.StructType.fromDDL(
            f"{keys}, events bigint, members bigint, total double, {DAY} date"), self.keys, DAY)
        self.members = self.rollup.member and VersionedTable(spark, os.path.join(path, "members"), T.StructType.fromDDL(
            f"{keys}, member {self.rollup.member[0]}, {DAY} date"), [*self.keys, "member"], DAY)

    def add(self, events: DataFrame, batch: str, lateness_days: int | None = None) -> None:
        """Count a batch of events in; ``batch`` names it, so that a repetition is recognised.

        With ``lateness_days``, a day is closed once events of a day later by more than that are stored: its further events are
        dropped, and what its distinct counts needed is no longer read or carried on.
        """
        r = self.rollup
        rows = r.only(events).select(*(c().alias(k) for k, (_, c) in r.keys.items()), (F.col(r.member[1]) if r.member else F.lit(None)).alias("member"),
                                     F.col(r.amount).alias("amount")).withColumn(DAY, F.to_date(r.time))
        closed = self._closed_before(lateness_days, batch)
        if closed:
            rows = rows.filter(F.col(DAY) >= F.lit(closed))
        found = rows.groupBy(*self.keys, "member", DAY).agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("total")).persist()
        try:
            days = F.col(DAY).isin([day for day, in found.select(DAY).distinct().collect()])
            sums = found.groupBy(*self.keys, DAY).agg(F.sum("events").alias("events"), F.sum("total").alias("total"))
            if self.members:
                seen = self.members.current(without=batch).filter(days).select(*self.keys, "member")
                new = found.filter("member is not null").select(*self.keys, "member", DAY).join(seen, [*self.keys, "member"], "left_anti")
                self.members.append(new, batch)
                counted = self.members.history(batch).filter(days).groupBy(*self.keys).agg(F.count(F.lit(1)).alias("members"))
                sums = sums.join(counted, self.keys, "left")
            else:
                sums = sums.withColumn("members", F.lit(0))
            before = self.totals.current(without=batch).filter(days).select(*self.keys, *(F.col(c).alias(f"_{c}") for c in ("events", "members", "total")))
            # an amount may be null; a sum of nothing but nulls is null too
            total = F.coalesce(F.col("total") + F.col("_total"), "total", "_total").alias("total")
            added = [(F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("events", "members")]
            self.totals.append(sums.join(before, self.keys, "left").select(*self.keys, *added, total, DAY), batch)
        finally:
            found.unpersist()

    def _closed_before(self, lateness_days: int | None, batch: str) -> dt.date | None:
        if lateness_days is None:
            return None
        stored = {p.folder for p in self.totals.parts() if p.batch != batch}
        days = [day for day in self.totals.partitions(stored) if day[:1].isdigit()]
        return dt.date.fromisoformat(max(days)) - dt.timedelta(days=lateness_days) if days else None

    def forget_closed(self, lateness_days: int) -> None:
        """Start a new members table state without closed days, so that its size follows the open ones."""
        closed = self._closed_before(lateness_days, "")
        if self.members and closed:
            self.members.merge(F.col(DAY) >= F.lit(closed))

    def _finished(self, rows: DataFrame, *others: str) -> DataFrame:
        return rows.select(*others, *self.keys, *(c().alias(name) for name, c in self.rollup.columns.items()))

    def current(self, start=None, end=None) -> DataFrame:
        """The rollup over all events added so far, as a batch computation gives it; bounds on days reach the files."""
        rows = self.totals.current()
        for bound, keep in ((start, F.col(DAY) >= F.to_date(F.lit(start))), (end, F.col(DAY) <= F.to_date(F.lit(end)))):
            rows = rows if bound is None else rows.filter(keep)
        return self._finished(rows)

    def history(self) -> DataFrame:
        """The rows that each batch changed, as they were then, with its name as ``batch``."""
        return self._finished(self.totals.history(), "batch")
