"""Retail calendar: which selling period a date falls in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Days before a holiday that already count as the holiday period (the day itself, +1, +2).
HOLIDAY_LEAD_DAYS = 2
# Holiday tables up to this many rows are broadcast (a century of public holidays).
BROADCAST_HOLIDAYS = 100_000


def season(day: Column) -> Column:
    """Periods by date alone: December, January, July, and 1-15 September; otherwise NULL."""
    month, dom = F.month(day), F.dayofmonth(day)
    return (F.when(month == 12, "christmas").when(month == 1, "winter_sales").when(month == 7, "summer_sales")
            .when((month == 9) & (dom <= 15), "back_to_school"))


def tag_retail_calendar(days: DataFrame, holidays: DataFrame, day_col: str = "day") -> DataFrame:
    """Label each row's date: 'holiday' when a holiday falls on it or the next two days, else its season.

    ``holiday`` names the earliest such holiday (smallest name on ties) and is
    NULL unless the period is 'holiday'.
    """
    near = (holidays.select(F.explode(F.sequence(F.lit(0), F.lit(HOLIDAY_LEAD_DAYS))).alias("_lead"),
                            F.col("day").alias("_hday"), F.col("name").alias("_hname"))
            .select(F.date_sub("_hday", F.col("_lead")).alias(day_col), "_hday", "_hname")
            .groupBy(day_col).agg(F.min(F.struct("_hday", "_hname")).alias("_h")))
    if holidays.count() <= BROADCAST_HOLIDAYS:
        near = F.broadcast(near)
    tagged = days.join(near, day_col, "left")
    period = F.when(F.col("_h").isNotNull(), "holiday").otherwise(season(F.col(day_col)))
    return tagged.select(*days.columns, period.alias("period"), F.col("_h._hname").alias("holiday"))
