"""Streams equal their batch queries, also across a restart; sinks and refreshes are idempotent."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pingwise.session import scratch_path
from pingwise import jobs
from pingwise.operators import messages, rollups, users
from pingwise.plans.enrichment import enrich_pings
from pingwise.plans.summaries import refresh_periodic_summaries
from pingwise.schemas import USER_EVENTS
from pingwise.sources import sinks
from pingwise.sources.tables import read_table
from pingwise.streaming import jobs as streams
from tests.compare import assert_same_rows


def _split_source(df, column, folder):
    """Land a table as two files: rows at or after the median first, the older rows second."""
    value = F.unix_micros(column) if column == "event_time" else F.col(column)
    cut = df.select(F.percentile_approx(value, 0.5)).first()[0]
    late = value >= cut
    first, second = os.path.join(folder, "part-1"), os.path.join(folder, "part-2")
    df.filter(late).coalesce(1).write.parquet(first)
    df.filter(~late).coalesce(1).write.parquet(second)
    return first, second


def _land(src_file_dir, target_dir, name):
    import shutil
    for f in os.listdir(src_file_dir):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(src_file_dir, f), os.path.join(target_dir, f"{name}-{f}"))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_stream_rollups_equal_batch_after_restart(spark, sf001):
    events = read_table(spark, sf001, "user_events")
    work = scratch_path(spark, "stream-test")
    first, second = _split_source(events, "event_time", os.path.join(work, "landing"))
    source = os.path.join(work, "source")
    os.makedirs(source)
    out = os.path.join(work, "out")
    _land(first, source, "a")
    for name in ("shop_visits_hourly", "latest_positions"):
        _run(streams.stream_rollup(spark, name, source, out))
    _run(streams.new_notifications(spark, source, out))
    _land(second, source, "b")
    for name in ("shop_visits_hourly", "latest_positions"):
        _run(streams.stream_rollup(spark, name, source, out))
    _run(streams.new_notifications(spark, source, out))
    got = streams.read_rollup(spark, "shop_visits_hourly", out)
    assert_same_rows(got.select(*rollups.shop_visits_hourly(events).columns).collect(),
                     rollups.shop_visits_hourly(events).collect())
    assert_same_rows(streams.read_rollup(spark, "latest_positions", out).collect(),
                     users.latest_positions(events).collect())
    pairs = spark.read.parquet(os.path.join(out, "new_notifications"))
    want = events.filter(~F.col("poi_info").rlike(r"(?U)^\s*$")).select("user_id", "poi_info").distinct()
    assert pairs.count() == want.count()
    assert pairs.select("user_id", "message").distinct().count() == pairs.count()


def test_stream_message_reuse_restates_out_of_order_rows(spark, sf001):
    req = read_table(spark, sf001, "message_requests")
    work = scratch_path(spark, "reuse-test")
    first, second = _split_source(req, "request_id", os.path.join(work, "landing"))
    source = os.path.join(work, "source")
    os.makedirs(source)
    out = os.path.join(work, "out")
    _land(first, source, "a")
    _run(streams.stream_message_reuse(spark, source, out))
    _land(second, source, "b")
    _run(streams.stream_message_reuse(spark, source, out))
    got = streams.read_message_reuse(spark, out)
    assert_same_rows(got.collect(), messages.message_reuse(req).collect())


def test_refresh_twice_keeps_counts(spark, sf001):
    events = read_table(spark, sf001, "user_events")
    out = scratch_path(spark, "summaries-test")
    first = {r.summary: r.row_count for r in refresh_periodic_summaries(spark, events, "2027-01-01", out).collect()}
    second = {r.summary: r.row_count for r in refresh_periodic_summaries(spark, events, "2027-01-01", out).collect()}
    assert first == second
    assert first["monthly_shop_summary"] == rollups.monthly_shop_summary(events).count()
    assert first["user_journey_summary"] == rollups.user_journeys(events).count()
    assert first["shop_performance_metrics"] == rollups.shop_performance(events, "2027-01-01").count()


def test_refreshes_of_other_periods_stay_and_are_not_counted(spark, sf0001):
    events = read_table(spark, sf0001, "user_events")
    out = scratch_path(spark, "summaries-test")
    stored = 0
    for as_of in ("2026-12-31 00:00:00", "2026-12-31 23:00:00", "2027-01-01 00:00:00"):
        counts = {r.summary: r.row_count for r in refresh_periodic_summaries(spark, events, as_of, out).collect()}
        want = rollups.shop_performance(events, as_of).count()
        stored += want
        assert counts["shop_performance_metrics"] == want
    assert spark.read.parquet(os.path.join(out, "shop_performance_metrics")).count() == stored


def test_stream_without_located_shops_stores_no_events(spark, sf0001):
    shops = read_table(spark, sf0001, "shops").limit(0)
    app_users = read_table(spark, sf0001, "app_users", ["user_id"])
    out = scratch_path(spark, "enrich-test")
    _run(streams.enrich_ping_stream(spark, (sf0001, "ping_feed.parquet"), lambda: shops, lambda: app_users, out))
    assert sinks.read_events(spark, os.path.join(out, "user_events")).count() == 0


def test_forgotten_notifications_free_their_memory(spark):
    work = scratch_path(spark, "notifications-test")
    source, out = os.path.join(work, "source"), os.path.join(work, "out")
    remembered = []
    # Made-up events: each day ten users get the day's message, and user 1 gets "Ciao" too.
    for day in range(1, 9):
        at = dt.datetime(2026, 12, day, 12)
        rows = [(day * 100 + u, at, u, 45.0, 9.0, 10.0, "Bar", text) for u in range(10) for text in ([f"day {day}"] + ["Ciao"] * (u == 1))]
        spark.createDataFrame(rows, USER_EVENTS).coalesce(1).write.mode("append").parquet(source)
        query = streams.new_notifications(spark, source, out, remember="2 days")
        _run(query)
        remembered.append(query.lastProgress.stateOperators[0].numRowsTotal if query.lastProgress else 0)
    got = [r.message for r in spark.read.parquet(os.path.join(out, "new_notifications")).collect()]
    assert all(got.count(f"day {day}") == 10 for day in range(1, 9))
    assert 1 < got.count("Ciao") < 8
    assert max(remembered) <= 44


def test_a_table_in_many_files_is_streamed_whole(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "user_events", spread=False).repartition(3).write.parquet(str(tmp_path / "user_events.parquet"))
    for job in (jobs.new_notifications, jobs.stream_latest_positions):
        rows = job(spark, sf0001).count()
        assert rows > 0 and job(spark, str(tmp_path)).count() == rows
