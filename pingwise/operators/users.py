"""User-centred views: profiles, recent activity, history, stats, positions, routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingwise.functions.geo import haversine_km
from pingwise.functions.numeric import round_half_even
from pingwise.functions.time import ts
from pingwise.operators import rollups
from pingwise.operators.dashboards import trailing
from pingwise.operators.sequences import chunked_row_number

PERIOD_DAYS = {"day": 1, "week": 7, "month": 30}
ROUTE_ORDER = ["event_time", "event_id", "latitude", "longitude"]


def _only(df: DataFrame, user_ids) -> DataFrame:
    return df if user_ids is None else df.filter(F.col("user_id").isin(list(user_ids)))


def user_profiles(users: DataFrame, user_ids: list[int] | None = None) -> DataFrame:
    """One profile per user: the latest registration wins, then the smallest (age, profession, interests)."""
    pick = F.min(F.struct((-F.unix_micros("registration_time")).alias("_newest"),
                          "age", "profession", "interests")).alias("_p")
    return (_only(users, user_ids).groupBy("user_id").agg(pick)
            .select("user_id", "_p.age", "_p.profession", "_p.interests"))


def user_recent_activity(events: DataFrame, as_of, hours: int = 24, user_ids: list[int] | None = None) -> DataFrame:
    """Per user over the trailing window: last position, distinct shops, events, active minutes, messages."""
    last = F.max(F.struct("event_time", "event_id", "latitude", "longitude")).alias("_last")
    return (_only(trailing(events, as_of, hours, "hours"), user_ids).groupBy("user_id")
            .agg(last, F.array_sort(F.collect_set("poi_name")).alias("recent_shops"),
                 F.count(F.lit(1)).alias("events"),
                 F.countDistinct(F.date_trunc("minute", "event_time")).alias("active_minutes"),
                 F.count_if(F.col("poi_info") != "").alias("messages_received"))
            .select("user_id", F.col("_last.latitude").alias("last_lat"), F.col("_last.longitude").alias("last_lon"),
                    "recent_shops", "events", "active_minutes", "messages_received"))


def user_history(daily: DataFrame, start=None, end=None) -> DataFrame:
    """From the daily activity rollup: active days, summed daily distinct shops, kilometres (2 decimals)."""
    df = daily
    if start is not None:
        df = df.filter(F.col("day") >= F.to_date(F.lit(start)))
    if end is not None:
        df = df.filter(F.col("day") <= F.to_date(F.lit(end)))
    return (df.groupBy("user_id")
            .agg(F.countDistinct("day").alias("total_days_active"),
                 F.sum("unique_shops").alias("total_shops_visited"),
                 F.sum("total_distance").alias("_m"))
            .select("user_id", "total_days_active", "total_shops_visited",
                    round_half_even(F.col("_m") / 1000, 2).alias("total_distance_km")))


def favorite_shops(events: DataFrame, k: int = 5) -> DataFrame:
    """Each user's ``k`` most frequent nearest shops over all time, ties by name."""
    counts = (events.filter(F.col("poi_name") != "").groupBy("user_id", "poi_name")
              .agg(F.count(F.lit(1)).alias("visits")))
    w = Window.partitionBy("user_id").orderBy(F.desc("visits"), F.asc("poi_name"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), F.col("poi_name").alias("name"), "visits"))


def peak_activity_hour(events: DataFrame) -> DataFrame:
    """Each user's busiest UTC hour of day over all rows, earliest on ties."""
    return events.groupBy("user_id").agg(F.mode(F.hour("event_time"), True).cast("int").alias("peak_activity_hour"))


def user_activity_report(events: DataFrame, as_of, start=None, end=None) -> DataFrame:
    """One record per user: recent activity, history, favourite shops and busiest hour.

    Every part is an aggregate keyed by ``user_id``, so the joins line up on the
    same hash partitioning.
    """
    recent = user_recent_activity(events, as_of)
    in_range = events  # bounds on the stored time reach the scan
    if start is not None:
        in_range = in_range.filter(F.col("event_time") >= F.to_date(F.lit(start)).cast("timestamp"))
    if end is not None:
        in_range = in_range.filter(F.col("event_time") < F.date_add(F.to_date(F.lit(end)), 1).cast("timestamp"))
    history = user_history(rollups.user_activity_daily(in_range))
    favs = (favorite_shops(events).groupBy("user_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "name", "visits"))).alias("_f"))
            .select("user_id", F.transform("_f", lambda f: F.struct(f["name"].alias("name"),
                                                                    f["visits"].alias("visits"))).alias("favorite_shops")))
    base = peak_activity_hour(events)
    empty = F.array().cast("array<string>")
    empty_favs = F.array().cast("array<struct<name:string,visits:bigint>>")
    return (base.join(recent, "user_id", "left").join(history, "user_id", "left").join(favs, "user_id", "left")
            .select("user_id", "last_lat", "last_lon",
                    F.coalesce("recent_shops", empty).alias("recent_shops"),
                    F.coalesce("active_minutes", F.lit(0)).cast("long").alias("active_minutes"),
                    F.coalesce("messages_received", F.lit(0)).cast("long").alias("messages_received"),
                    F.coalesce("total_days_active", F.lit(0)).cast("long").alias("total_days_active"),
                    F.coalesce("total_shops_visited", F.lit(0)).cast("long").alias("total_shops_visited"),
                    F.coalesce("total_distance_km", F.lit(0.0)).alias("total_distance_km"),
                    F.coalesce("favorite_shops", empty_favs).alias("favorite_shops"),
                    "peak_activity_hour"))


def user_stats(events: DataFrame, as_of, period: str = "day") -> DataFrame:
    """Per user over the last day, week or month: events, active days, distinct shops, notifications."""
    if period not in PERIOD_DAYS:
        raise ValueError(f"period must be one of {tuple(PERIOD_DAYS)}")
    return (trailing(events, as_of, PERIOD_DAYS[period], "days").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("total_events"),
                 F.countDistinct(F.to_date("event_time")).alias("active_days"),
                 F.countDistinct("poi_name").alias("unique_shops"),
                 F.count_if(F.col("poi_info") != "").alias("notifications")))


def latest_positions(events: DataFrame) -> DataFrame:
    """Each user's newest position, time and message (NULL when none was sent)."""
    last = F.max(F.struct("event_time", "event_id", "latitude", "longitude", "poi_info")).alias("_l")
    return (events.groupBy("user_id").agg(last)
            .select("user_id", F.col("_l.latitude").alias("latitude"), F.col("_l.longitude").alias("longitude"),
                    F.nullif(F.col("_l.poi_info"), F.lit("")).alias("message"),
                    F.col("_l.event_time").alias("last_time")))


def user_promotions(events: DataFrame, limit: int = 10, offset: int = 0) -> DataFrame:
    """A page of each user's received messages, newest first.

    The rank filter lets Spark keep only the best ``offset + limit`` rows per user
    in every task before the shuffle, so a very active user does not move all rows.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("event_time"), F.desc("event_id"),
                                              F.asc("poi_name"), F.asc("poi_info"))
    return (events.filter(F.col("poi_info") != "")
            .withColumn("rank", F.row_number().over(w))
            .filter((F.col("rank") > offset) & (F.col("rank") <= offset + limit))
            .select("user_id", F.col("rank").cast("int"), "event_id", "event_time", "poi_name", "poi_info"))


def user_routes(events: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Track points of the trailing window, numbered per user in time order, with nearest shop and range."""
    df = trailing(events, as_of, hours, "hours")
    numbered = chunked_row_number(df, "user_id", F.date_trunc("hour", "event_time"), ROUTE_ORDER)
    return numbered.select("user_id", "seq", "event_time", "latitude", "longitude", "poi_name", "poi_range")


def route_distance(events: DataFrame, start=None, end=None) -> DataFrame:
    """Kilometres travelled per user between consecutive positions (sphere, R = 6371 km), as a running total.

    Each user's route is cut into UTC days that are processed in parallel; a
    per-(user, day) summary carries the point count, the day's distance and the
    step across midnight to the next day.
    """
    df = events
    if start is not None:
        df = df.filter(F.col("event_time") >= ts(start))
    if end is not None:
        df = df.filter(F.col("event_time") <= ts(end))
    df = df.select("user_id", "event_time", "event_id", "latitude", "longitude",
                   F.to_date("event_time").alias("_day"))
    inner = Window.partitionBy("user_id", "_day").orderBy(*ROUTE_ORDER)
    df = (df.withColumn("_pos", F.row_number().over(inner))
          .withColumn("_step", F.coalesce(haversine_km(F.lag("latitude").over(inner), F.lag("longitude").over(inner),
                                                       F.col("latitude"), F.col("longitude")), F.lit(0.0)))
          .withColumn("_run", F.sum("_step").over(inner.rowsBetween(Window.unboundedPreceding, 0))))
    days = (df.groupBy("user_id", "_day")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("_step").alias("_km"),
                 F.min(F.struct(*ROUTE_ORDER)).alias("_first"), F.max(F.struct(*ROUTE_ORDER)).alias("_lastp")))
    by_day = Window.partitionBy("user_id").orderBy("_day")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    prev = F.lag("_lastp").over(by_day)
    days = (days.withColumn("_bridge", F.coalesce(haversine_km(prev["latitude"], prev["longitude"],
                                                               F.col("_first.latitude"), F.col("_first.longitude")),
                                                  F.lit(0.0)))
            .withColumn("_seq0", F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .withColumn("_km0", F.coalesce(F.sum(F.col("_km") + F.col("_bridge")).over(before), F.lit(0.0)))
            .select("user_id", "_day", "_bridge", "_seq0", "_km0"))
    return (df.join(days, ["user_id", "_day"])
            .select("user_id", (F.col("_seq0") + F.col("_pos")).cast("long").alias("seq"), "event_time",
                    "latitude", "longitude",
                    F.when(F.col("_pos") == 1, F.col("_bridge")).otherwise(F.col("_step")).alias("step_km"),
                    (F.col("_km0") + F.col("_bridge") + F.col("_run")).alias("running_km")))
