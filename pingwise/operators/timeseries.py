"""Time series from raw events or from stored rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingwise.functions.time import bucket, in_closed_range, ts
from pingwise.operators import rollups

EVENT_METRICS = ("visits", "unique_users", "avg_distance", "messages")


def _event_filters(events: DataFrame, start, end, shop=None, user_id=None) -> DataFrame:
    df = events.filter(in_closed_range("event_time", start, end))
    if shop is not None:
        df = df.filter(F.col("poi_name") == F.lit(shop))
    if user_id is not None:
        df = df.filter(F.col("user_id") == F.lit(user_id))
    return df


def event_timeseries(events: DataFrame, metric: str = "visits", granularity: str = "hour", start=None, end=None,
                     shop: str | None = None, user_id: int | None = None) -> DataFrame:
    """``(timestamp, value)`` per non-empty bucket, both bounds inclusive, in time order.

    Metrics: ``visits`` (rows), ``unique_users`` (exact distinct users),
    ``avg_distance`` (mean shop distance) and ``messages`` (rows with a message).
    A filter on user 0 or on the empty shop name is applied like any other.
    """
    if metric not in EVENT_METRICS:
        raise ValueError(f"metric must be one of {EVENT_METRICS}, not {metric!r}")
    value = {
        "visits": F.count(F.lit(1)),
        "unique_users": F.countDistinct("user_id"),
        "avg_distance": F.avg("poi_range"),
        "messages": F.count_if(F.col("poi_info") != ""),
    }[metric]
    return (_event_filters(events, start, end, shop, user_id)
            .groupBy(bucket("event_time", granularity).alias("timestamp"))
            .agg(value.cast("double").alias("value"))
            .orderBy("timestamp"))


def approx_unique_users_timeseries(events: DataFrame, granularity: str = "hour", start=None, end=None,
                                   shop: str | None = None, user_id: int | None = None) -> DataFrame:
    """Estimated distinct users per bucket (HLL sketch), for cheap dashboards over long ranges."""
    return (_event_filters(events, start, end, shop, user_id)
            .groupBy(bucket("event_time", granularity).alias("timestamp"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", rollups.HLL_LG_K)).cast("double").alias("value"))
            .orderBy("timestamp"))


# Which rollup serves each grain, and how each metric is summed from it.
ROLLUP_METRICS = {
    "hour": {"visits": "visits", "unique_users": "unique_visitors", "avg_distance": "avg_distance"},
    "day": {"visits": "total_events", "unique_shops": "unique_shops", "total_distance": "total_distance"},
    "month": {"visits": "total_visits", "unique_users": "unique_visitors", "avg_distance": "avg_distance"},
}


def timeseries_from_rollups(rollup: DataFrame, granularity: str, metric: str = "visits",
                            start=None, end=None) -> DataFrame:
    """Sum a rollup column per bucket; bounds apply to the bucket start, both inclusive.

    ``rollup`` is the hourly shop rollup for ``hour``, the daily user rollup for
    ``day`` and the monthly shop summary for ``month``. Distinct counts are summed
    across keys (not distinct over the bucket); mean distance is weighted by visits.
    """
    if granularity not in ROLLUP_METRICS or metric not in ROLLUP_METRICS[granularity]:
        raise ValueError(f"no rollup metric {metric!r} at granularity {granularity!r}")
    column = ROLLUP_METRICS[granularity][metric]
    time_col = {"hour": F.col("hour"), "day": F.col("day").cast("timestamp"),
                "month": F.col("month").cast("timestamp")}[granularity]
    df = rollup.withColumn("_t", time_col).filter(in_closed_range("_t", start, end))
    if metric == "avg_distance":
        weight = "visits" if granularity == "hour" else "total_visits"
        value = F.sum(F.col("avg_distance") * F.col(weight)) / F.sum(weight)
    else:
        value = F.sum(column)
    return df.groupBy(F.col("_t").alias("timestamp")).agg(value.cast("double").alias("value")).orderBy("timestamp")


def rollup_timeseries(events: DataFrame, granularity: str = "hour", metric: str = "visits",
                      start=None, end=None) -> DataFrame:
    """Build the rollup for the grain from events and read the series from it.

    Only events of the buckets in range are read: the bounds also apply to the stored event time.
    """
    if granularity not in ROLLUP_METRICS or metric not in ROLLUP_METRICS[granularity]:
        raise ValueError(f"no rollup metric {metric!r} at granularity {granularity!r}")
    rollup = {"hour": rollups.shop_visits_hourly, "day": rollups.user_activity_daily,
              "month": rollups.monthly_shop_summary}[granularity]
    if start is not None:  # a bucket that starts at or after the bound holds no earlier event
        events = events.filter(F.col("event_time") >= ts(start))
    if end is not None:
        after = F.date_trunc(granularity, ts(end)) + F.expr(f"INTERVAL 1 {granularity}")
        events = events.filter(F.col("event_time") < after)
    rollup = rollup(events)
    return timeseries_from_rollups(rollup, granularity, metric, start, end)
