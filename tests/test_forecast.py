"""Forecasts repeat a steady weekly rhythm, ignore noise and look only at the past."""

from pyspark.sql import functions as F

from pingwise.operators import visits
from pingwise.sources.tables import read_table


def test_a_weekly_rhythm_is_repeated(spark):
    # Made-up visits over nine weeks: 1, 3, ... 13 a day through the week.
    events = spark.range(63).selectExpr("timestamp'2026-10-23 09:00:00' + make_dt_interval(cast(id as int)) event_time",
                                        "explode(sequence(1, 1 + cast(id % 7 as int) * 2)) x", "'A' poi_name")
    got = visits.visit_forecast(events, "2026-12-25").orderBy("day").collect()
    assert [r.last_week_visits for r in got] == [1, 3, 5, 7, 9, 11, 13]
    assert all(abs(r.expected_visits - r.last_week_visits) < 1e-9 for r in got)
    error = visits.forecast_error(events, "2026-12-25").first()
    assert error.shop_days == 7 and error.mean_squared_error < 1e-9
    assert visits.visit_forecast(events.limit(0), "2026-12-25").count() == 0


def test_stored_visits_are_forecast_no_worse_than_by_their_mean(spark, sf001):
    as_of = F.lit("2026-12-25").cast("timestamp")
    events = read_table(spark, sf001, "user_events", ["event_time", "poi_name"]).filter("poi_name != ''")
    got = visits.visit_forecast(events, "2026-12-25").toPandas()
    past = events.filter(F.col("event_time") < as_of)
    assert len(got) == 7 * past.select("poi_name").distinct().count() and (got.expected_visits >= 0).all()
    assert visits.visit_forecast(past, "2026-12-25").toPandas().expected_visits.sum() == got.expected_visits.sum()
    days = past.agg(F.date_diff(F.to_date(F.lit("2026-12-25")), F.to_date(F.min("event_time")))).first()[0]
    flat = past.groupBy("poi_name").count().toPandas().set_index("poi_name")["count"] / days
    true = events.filter(F.col("event_time") >= as_of).groupBy("poi_name", F.to_date("event_time").alias("day")).count().collect()
    true = {(r.poi_name, r.day): r["count"] for r in true}
    seen = [true.get(key, 0) for key in zip(got.shop_id, got.day)]
    assert ((got.expected_visits - seen) ** 2).sum() <= 1.05 * ((got.shop_id.map(flat) - seen) ** 2).sum()
