"""Reports on visits: who comes to which kind of shop, how long they stay, and the last year by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingwise.functions.text import age_band, strip
from pingwise.functions.time import ts
from pingwise.operators import rollups
from pingwise.operators.dashboards import trailing
from pingwise.operators.users import user_profiles

STAY_RADIUS_M = 200.0


def audience_report(events: DataFrame, users: DataFrame, shops: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Events, visitors and messages by age band, profession and shop category over the trailing days.

    An event counts once in each category that shops of its name have, and under NULL when they have
    none. Users without a profile have a NULL age band and profession. Events are summed by user and shop name
    before any join, so a busy user or a large chain does not weigh on one task.
    """
    visits = (rollups.with_shop(trailing(events, as_of, days, "days")).groupBy("user_id", "poi_name")
              .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("poi_info") != "").alias("messages")))
    people = user_profiles(users).select("user_id", age_band(F.col("age")).alias("age_band"),
                                         F.lower(strip(F.col("profession"))).alias("profession"))
    kinds = (shops.filter(F.col("category").isNotNull() & F.col("shop_name").isNotNull())
             .select(F.col("shop_name").alias("poi_name"), F.lower(strip(F.col("category"))).alias("category")).distinct())
    return (visits.join(people, "user_id", "left").join(kinds, "poi_name", "left")
            .groupBy("age_band", "profession", "category")
            .agg(F.sum("events").alias("events"), F.countDistinct("user_id").alias("visitors"),
                 F.sum("messages").alias("messages")))


def shop_stays(events: DataFrame, max_gap_minutes: int = 10, radius_m: float = STAY_RADIUS_M) -> DataFrame:
    """Unbroken stays: ``user_id, shop_id, started, ended, messaged``.

    A stay is a run of one user's consecutive events near one shop, neighbours at most ``max_gap_minutes``
    apart. Each user's hours are cut into runs in parallel; then only the first and last run of every hour
    are lined up, to join stays that go on into the next hour. Repeated rows change nothing: they are neighbours.
    """
    gap = F.make_dt_interval(mins=F.lit(max_gap_minutes))
    near = (F.col("poi_name") != "") & (F.col("poi_range") <= radius_m)
    rows = events.select("*", F.date_trunc("hour", "event_time").alias("_hour"), near.alias("_near"))
    hour = Window.partitionBy("user_id", "_hour")
    order = hour.orderBy("event_time", "event_id", "latitude", "longitude", "poi_name", "poi_range", "poi_info")

    def before(column: str):
        return F.lag(column).over(order)

    goes_on = (F.col("_near") & before("_near") & (F.col("poi_name") == before("poi_name"))
               & (F.col("event_time") - before("event_time") <= gap))
    runs = (rows.withColumn("_new", F.when(goes_on, 0).otherwise(1))
            .withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_runs", F.sum("_new").over(hour))
            .groupBy("user_id", "_hour", "_run")
            .agg(F.first("_near").alias("_near"), F.first("poi_name").alias("shop_id"), F.min("event_time").alias("started"),
                 F.max("event_time").alias("ended"), F.max(F.col("poi_info") != "").alias("messaged"),
                 F.first("_runs").alias("_runs")))
    stay = ["user_id", "shop_id", "started", "ended", "messaged"]
    first, last = F.col("_run") == 1, F.col("_run") == F.col("_runs")
    whole = runs.filter(F.col("_near") & ~first & ~last).select(stay)
    user = Window.partitionBy("user_id").orderBy("_hour", "_run")
    joined = (first & F.col("_near") & F.lag("_near").over(user) & (F.col("shop_id") == F.lag("shop_id").over(user))
              & (F.col("started") - F.lag("ended").over(user) <= gap))
    edges = (runs.filter(first | last).withColumn("_new", F.when(joined, 0).otherwise(1))
             .withColumn("_stay", F.sum("_new").over(user.rowsBetween(Window.unboundedPreceding, 0)))
             .filter("_near").groupBy("user_id", "_stay")
             .agg(F.first("shop_id").alias("shop_id"), F.min("started").alias("started"), F.max("ended").alias("ended"),
                  F.max("messaged").alias("messaged")))
    return whole.unionByName(edges.select(stay))


def shop_dwell_times(events: DataFrame, max_gap_minutes: int = 10) -> DataFrame:
    """Per shop name: stays, visitors, mean and longest stay in seconds, and stays with a message."""
    seconds = (F.unix_micros("ended") - F.unix_micros("started")) / 1e6
    return (shop_stays(events, max_gap_minutes).groupBy("shop_id")
            .agg(F.count(F.lit(1)).alias("stays"), F.countDistinct("user_id").alias("visitors"),
                 F.avg(seconds).alias("avg_dwell_s"), F.max(seconds).alias("max_dwell_s"),
                 F.count_if("messaged").alias("messaged_stays")))


def message_returns(events: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per shop name: stays with and without a message, and how many of each the user came back after.

    A stay counts once it ended ``days`` or more before ``as_of``. The user came back if another stay at the same
    shop began on a later date and within ``days`` of the end.
    """
    span = F.make_dt_interval(days=F.lit(days))
    stays = shop_stays(events)
    visit = ["user_id", "shop_id"]
    # every stay twice: as one that may bring the user back, on its last date, and as a return, on its first
    starts = stays.select(*visit, F.unix_date(F.to_date("started")).alias("date"), "started", F.lit(None).cast("timestamp").alias("ended"), "messaged")
    ends = stays.select(*visit, F.unix_date(F.to_date("ended")).alias("date"), F.lit(None).cast("timestamp").alias("started"), "ended", "messaged")
    later = Window.partitionBy(*visit).orderBy("date").rangeBetween(1, Window.unboundedFollowing)
    back = F.coalesce(F.col("next") <= F.col("ended") + span, F.lit(False))
    return (starts.unionByName(ends).withColumn("next", F.min("started").over(later))
            .filter(F.col("ended") <= ts(as_of) - span).groupBy("shop_id")
            .agg(F.count_if("messaged").alias("messaged_stays"), F.count_if(F.col("messaged") & back).alias("messaged_returns"),
                 F.count_if(~F.col("messaged")).alias("other_stays"), F.count_if(~F.col("messaged") & back).alias("other_returns")))


def yearly_visit_series(stored: DataFrame, events: DataFrame, as_of, raw_start, shop: str | None = None) -> DataFrame:
    """Visits of the twelve months before ``as_of``, by month.

    Months before ``raw_start`` come from stored summaries, of which the newest per month and shop counts;
    later months are summarised from events.
    """
    end = F.trunc(ts(as_of), "month")
    start, raw = F.add_months(end, -12), F.to_date(ts(raw_start))
    figures = ["total_visits", "unique_visitors", "avg_distance"]
    old = (stored.filter((F.col("month") >= start) & (F.col("month") < F.least(raw, end))).groupBy("month", "shop_id")
           .agg(F.max(F.struct("calculated_at", *figures)).alias("_s")).select("month", "shop_id", "_s.*"))
    kept = events.filter((F.col("event_time") >= F.greatest(raw, start).cast("timestamp"))
                         & (F.col("event_time") < end.cast("timestamp")))
    months = old.unionByName(rollups.monthly_shop_summary(kept))
    if shop is not None:
        months = months.filter(F.col("shop_id") == shop)
    return (months.groupBy("month")
            .agg(F.count(F.lit(1)).alias("shops"), F.sum("total_visits").alias("visits"),
                 F.sum("unique_visitors").alias("unique_visitors"),
                 F.try_divide(F.sum(F.col("avg_distance") * F.col("total_visits")), F.sum("total_visits")).alias("avg_distance"))
            .orderBy("month"))


def visit_forecast(events: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Each shop's expected visits on the ``days`` days from ``as_of`` on, beside those of a week earlier.

    The forecast is the shop's mean visits a day, moved towards its mean for that day of the week. How far depends on how much the
    days of the week differ beyond what chance explains: a steady weekly rhythm is repeated, noise is left out. Only visits before
    ``as_of`` count, and days without a visit count as 0.
    """
    past = events.filter((F.col("poi_name") != "") & (F.col("event_time") < ts(as_of)))
    daily = past.groupBy(F.col("poi_name").alias("shop_id"), F.to_date("event_time").alias("_date")).agg(F.count(F.lit(1)).alias("_n"))
    today = F.to_date(ts(as_of))
    span = F.date_diff(today, events.agg(F.to_date(F.min("event_time"))).scalar())
    # days of the history that lie a whole number of weeks before day k of the forecast
    same_days = F.floor((F.col("_span") + F.col("_k")) / 7).cast("double")
    weekday = F.pmod(F.date_diff("_date", today), F.lit(7)).alias("_k")
    by_weekday = daily.groupBy("shop_id", weekday).agg(
        F.sum("_n").alias("_sum"), F.sum(F.col("_n") * F.col("_n")).alias("_squares"),
        F.coalesce(F.sum(F.when(F.col("_date") >= F.date_sub(today, 7), F.col("_n"))), F.lit(0)).alias("_last"))
    full = (by_weekday.select("shop_id").distinct().select("shop_id", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("_k"))
            .join(by_weekday, ["shop_id", "_k"], "left").fillna(0, ["_sum", "_squares", "_last"])
            .withColumn("_span", span).withColumn("_days", same_days)
            .withColumn("_mean", F.coalesce(F.try_divide("_sum", "_days"), F.lit(0.0))))
    shop = full.groupBy("shop_id").agg(
        (F.sum("_sum") / F.first("_span")).alias("_flat"),
        F.sum(F.col("_squares") - F.col("_sum") * F.col("_mean")).alias("_within"),
        F.sum(F.col("_days") * F.col("_mean") * F.col("_mean")).alias("_between"), F.first("_span").alias("_all"))
    chance = F.try_divide(F.greatest("_within", F.lit(0.0)), F.greatest(F.col("_all") - 7, F.lit(0))) * 6
    spread = F.col("_between") - F.col("_all") * F.col("_flat") * F.col("_flat")
    trust = F.coalesce(F.greatest(F.lit(0.0), 1 - F.try_divide(chance, F.when(spread > 1e-9, spread))), F.lit(0.0))
    return (full.join(shop.select("shop_id", "_flat", trust.alias("_trust")), "shop_id")
            .join(F.broadcast(events.sparkSession.range(days).select(F.col("id").cast("int").alias("_ahead"))), F.col("_k") == F.col("_ahead") % 7)
            .select("shop_id", F.date_add(today, F.col("_ahead")).alias("day"), F.col("_last").cast("long").alias("last_week_visits"),
                    F.greatest(F.lit(0.0), F.col("_flat") + F.col("_trust") * (F.col("_mean") - F.col("_flat"))).alias("expected_visits")))


def forecast_error(events: DataFrame, as_of, days: int = 7) -> DataFrame:
    """How far :func:`visit_forecast` would have been off in the last known ``days`` days, had it been made before them.

    One row: ``shop_days`` and ``mean_squared_error`` over all shops and days of that forecast.
    """
    since = F.date_sub(F.to_date(ts(as_of)), days)
    true = (events.filter((F.col("event_time") >= since.cast("timestamp")) & (F.col("event_time") < ts(as_of)))
            .groupBy(F.col("poi_name").alias("shop_id"), F.to_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("_true")))
    off = F.col("expected_visits") - F.coalesce("_true", F.lit(0))
    return visit_forecast(events, since.cast("timestamp"), days).join(true, ["shop_id", "day"], "left").agg(
        F.count(F.lit(1)).alias("shop_days"), F.avg(off * off).alias("mean_squared_error"))
