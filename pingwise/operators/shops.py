"""Shop reports built on the performance summary and the monthly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingwise.functions.numeric import round_half_even
from pingwise.functions.time import minus, ts
from pingwise.operators.dashboards import ranked

TREND_THRESHOLD = 0.05


def latest_shop_metrics(performance: DataFrame, as_of, period_days: int = 7,
                        names: list[str] | None = None) -> DataFrame:
    """The newest performance row per shop among periods ending within ``period_days`` of ``as_of``.

    ``performance`` may hold one refresh or a stored history of them. Rates are
    rounded half-to-even to 3 decimals and distances to 1 for display.
    """
    df = performance.filter(F.col("period_end") >= minus(as_of, period_days, "days"))
    if names is not None:
        df = df.filter(F.col("shop_id").isin(list(names)))
    w = Window.partitionBy("shop_id").orderBy(F.desc("period_end"), F.desc("updated_at"))
    return (df.withColumn("_n", F.row_number().over(w)).filter("_n = 1")
            .select("shop_id", F.col("total_impressions").alias("total_visits"), "unique_visitors",
                    round_half_even("conversion_rate", 3).alias("conversion_rate"), "peak_hour",
                    round_half_even("avg_dwell_time", 1).alias("avg_distance_m")))


def shop_trends(events: DataFrame, as_of, period_days: int = 7, names: list[str] | None = None) -> DataFrame:
    """Visits this period versus the one before, per shop name, from one scan.

    ``change = (current - previous) / previous`` (NULL without previous visits);
    direction ``up`` above +5% or when change is NULL, ``down`` below -5%, else
    ``stable``; the naive forecast is ``floor(current^2 / previous)``.
    """
    end = ts(as_of)
    mid = minus(as_of, period_days, "days")
    start = minus(as_of, 2 * period_days, "days")
    df = events.filter((F.col("event_time") >= start) & (F.col("event_time") <= end))
    df = df.filter(F.col("poi_name") != "") if names is None else df.filter(F.col("poi_name").isin(list(names)))
    counts = (df.groupBy(F.col("poi_name").alias("shop_id"))
              .agg(F.count_if(F.col("event_time") >= mid).alias("current_visits"),
                   F.count_if(F.col("event_time") < mid).alias("previous_visits"))
              .filter(F.col("current_visits") > 0))
    prev = F.nullif(F.col("previous_visits"), F.lit(0))
    change = (F.col("current_visits") - prev) / prev
    return (counts.withColumn("_change", change)
            .select("shop_id", "current_visits", "previous_visits",
                    F.when(F.col("_change").isNull() | (F.col("_change") > TREND_THRESHOLD), "up")
                    .when(F.col("_change") < -TREND_THRESHOLD, "down").otherwise("stable").alias("trend_direction"),
                    round_half_even(F.col("_change") * 100, 1).alias("percent_change"),
                    F.when(F.col("_change").isNotNull(),
                           F.expr("(current_visits * current_visits) div previous_visits")).alias("forecast_next_period")))


def shop_performance_report(metrics: DataFrame, trends: DataFrame) -> DataFrame:
    """Latest metrics per shop with the week-over-week trend (NULL without current visits)."""
    return metrics.join(trends.select("shop_id", "trend_direction", "percent_change", "forecast_next_period"),
                        "shop_id", "left")


def conversion_ranking(performance: DataFrame, as_of, period_days: int = 7) -> DataFrame:
    """Performance rows of the latest period ranked by conversion rate, then name."""
    df = performance.filter(F.col("period_end") >= minus(as_of, period_days, "days"))
    return ranked(df, [F.desc("conversion_rate"), F.asc("shop_id")]).select(
        F.col("rank").cast("int"), "shop_id", "period_start", "conversion_rate", "total_impressions")


def top_monthly_shops(monthly: DataFrame, as_of, k: int = 50, months: int = 3) -> DataFrame:
    """The ``k`` largest monthly summaries from ``as_of`` minus ``months`` months on."""
    since = F.add_months(F.to_date(ts(as_of)), -months)
    df = monthly.filter(F.col("month") >= since)
    return ranked(df, [F.desc("total_visits"), F.asc("shop_id"), F.asc("month")], k).select(
        F.col("rank").cast("int"), "shop_id", "month", "total_visits", "unique_visitors")
