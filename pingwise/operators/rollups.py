"""Rollups of the ``user_events`` fact table.

One definition per rollup serves the batch refresh and the streaming update.
The shop key of every rollup is the stored ``poi_name``, so branches of a chain
with one name merge; rows with no shop (``''``) are left out of shop rollups.
Distinct counts are exact unless the function says it estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingwise.functions.numeric import round_half_even
from pingwise.functions.time import minus, ts

# Sketch size of the mergeable distinct-visitor estimates (2^14 registers, about 0.8% error).
HLL_LG_K = 14


def with_shop(events: DataFrame) -> DataFrame:
    return events.filter(F.col("poi_name") != "")


def shop_visits_hourly(events: DataFrame) -> DataFrame:
    """Visits, exact distinct visitors and mean shop distance per shop name and UTC hour."""
    return (with_shop(events)
            .groupBy(F.col("poi_name").alias("shop_id"), F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.countDistinct("user_id").alias("unique_visitors"),
                 F.avg("poi_range").alias("avg_distance")))


def approx_shop_visits_hourly(events: DataFrame, sketches: bool = False) -> DataFrame:
    """As :func:`shop_visits_hourly`, with distinct visitors estimated from an HLL sketch.

    With ``sketches=True`` the sketch itself is kept (``visitor_sketch``) so hours can
    be merged into days or months with ``hll_union_agg`` without rescanning events.
    """
    df = (with_shop(events)
          .groupBy(F.col("poi_name").alias("shop_id"), F.date_trunc("hour", "event_time").alias("hour"))
          .agg(F.count(F.lit(1)).alias("visits"),
               F.hll_sketch_agg("user_id", HLL_LG_K).alias("visitor_sketch"),
               F.avg("poi_range").alias("avg_distance"))
          .withColumn("unique_visitors", F.hll_sketch_estimate("visitor_sketch")))
    cols = ["shop_id", "hour", "visits", "unique_visitors", "avg_distance"]
    return df.select(*cols, "visitor_sketch") if sketches else df.select(*cols)


def user_activity_daily(events: DataFrame) -> DataFrame:
    """Per user and UTC day: events, distinct nearest shops ('' is one value) and summed shop distance."""
    return (events.groupBy("user_id", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.countDistinct("poi_name").alias("unique_shops"),
                 F.sum("poi_range").alias("total_distance")))


def heat_bucket(col: str, digits: int = 3):
    """Coordinate rounded half-to-even to ``digits`` decimals in double arithmetic."""
    return round_half_even(F.col(col), digits)


def location_heatmap_hourly(events: DataFrame, digits: int = 3) -> DataFrame:
    """Event counts per UTC hour on a grid of coordinates rounded to ``digits`` decimals."""
    return (events.groupBy(F.date_trunc("hour", "event_time").alias("hour"),
                           heat_bucket("latitude", digits).alias("lat_bucket"),
                           heat_bucket("longitude", digits).alias("lon_bucket"))
            .agg(F.count(F.lit(1)).alias("activity_count")))


def _month_filter(events: DataFrame, month) -> DataFrame:
    if month is None:
        return events
    start = F.to_date(F.lit(month)).cast("timestamp")
    return events.filter((F.col("event_time") >= start) & (F.col("event_time") < F.add_months(start, 1).cast("timestamp")))


def monthly_shop_summary(events: DataFrame, month=None, calculated_at=None) -> DataFrame:
    """Per UTC month and shop name: visits, exact distinct visitors, mean distance.

    ``month`` (any date in it) restricts to that month; None covers every month present.
    """
    calc = ts(calculated_at) if calculated_at is not None else F.current_timestamp()
    return (_month_filter(with_shop(events), month)
            .groupBy(F.trunc("event_time", "month").alias("month"), F.col("poi_name").alias("shop_id"))
            .agg(F.count(F.lit(1)).alias("total_visits"),
                 F.countDistinct("user_id").alias("unique_visitors"),
                 F.avg("poi_range").alias("avg_distance"))
            .withColumn("calculated_at", calc))


def approx_monthly_shop_summary(events: DataFrame, month=None, calculated_at=None) -> DataFrame:
    """As :func:`monthly_shop_summary`, with distinct visitors estimated from an HLL sketch."""
    calc = ts(calculated_at) if calculated_at is not None else F.current_timestamp()
    return (_month_filter(with_shop(events), month)
            .groupBy(F.trunc("event_time", "month").alias("month"), F.col("poi_name").alias("shop_id"))
            .agg(F.count(F.lit(1)).alias("total_visits"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("unique_visitors"),
                 F.avg("poi_range").alias("avg_distance"))
            .withColumn("calculated_at", calc)
            .select("month", "shop_id", "total_visits", "unique_visitors", "avg_distance", "calculated_at"))


def shop_performance(events: DataFrame, as_of, period_days: int = 7, updated_at=None) -> DataFrame:
    """Per shop name over ``[as_of - period_days, as_of]``.

    Impressions (rows), distinct visitors, conversion (share of rows that carried a
    message), busiest UTC hour of day (earliest on ties) and the mean shop distance,
    which the stored table calls ``avg_dwell_time``.
    """
    start = minus(as_of, period_days, "days")
    end = ts(as_of)
    upd = ts(updated_at) if updated_at is not None else F.current_timestamp()
    return (with_shop(events)
            .filter((F.col("event_time") >= start) & (F.col("event_time") <= end))
            .groupBy(F.col("poi_name").alias("shop_id"))
            .agg(F.count(F.lit(1)).alias("total_impressions"),
                 F.countDistinct("user_id").alias("unique_visitors"),
                 (F.count_if(F.col("poi_info") != "") / F.count(F.lit(1))).alias("conversion_rate"),
                 F.mode(F.hour("event_time"), True).alias("peak_hour"),
                 F.avg("poi_range").alias("avg_dwell_time"))
            .select("shop_id", start.alias("period_start"), end.alias("period_end"), "total_impressions",
                    "unique_visitors", "conversion_rate", F.col("peak_hour").cast("int").alias("peak_hour"),
                    "avg_dwell_time", upd.alias("updated_at")))


def user_journeys(events: DataFrame, day=None, created_at=None) -> DataFrame:
    """Per user and UTC day: nearest shops in time order (repeats kept), summed distance, duration.

    ``day`` restricts to one date; None covers every day present.
    """
    df = with_shop(events)
    if day is not None:
        d = F.to_date(F.lit(day))
        df = df.filter((F.col("event_time") >= d.cast("timestamp"))
                       & (F.col("event_time") < F.date_add(d, 1).cast("timestamp")))
    created = ts(created_at) if created_at is not None else F.current_timestamp()
    ordered = F.array_sort(F.collect_list(F.struct("event_time", "event_id", "poi_name")))
    return (df.groupBy("user_id", F.to_date("event_time").alias("journey_date"))
            .agg(ordered.alias("_visits"), F.sum("poi_range").alias("total_distance"),
                 F.min("event_time").alias("_first"), F.max("event_time").alias("_last"))
            .select("user_id", "journey_date",
                    F.transform("_visits", lambda v: v["poi_name"]).alias("shops_visited"),
                    "total_distance",
                    (F.unix_seconds("_last") - F.unix_seconds("_first")).cast("int").alias("journey_duration"),
                    created.alias("created_at")))
