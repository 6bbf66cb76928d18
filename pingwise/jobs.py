"""Runnable jobs: each reads the stored tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters with the defaults
documented on it. ``as_of`` is the reporting instant that replaces "now", so a
rerun of a report gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingwise.functions import calendar
from pingwise.operators import catalog, dashboards, messages, nearest, rollups, shops as shop_reports, telemetry
from pingwise.operators import feed_health, incidents, timeseries, users, visits
from pingwise.plans import catalog_etl, daily_visits, enrichment, erasure, notifications, summaries
from pingwise.session import scratch_path, shuffled, store_rows
from pingwise.sources import logs, pings, sinks
from pingwise.sources.tables import read_table
from pingwise.streaming import jobs as streams

DEFAULT_AS_OF = "2027-01-01 00:00:00"
SERIES_START = "2026-09-01 00:00:00"
SERIES_END = "2027-01-01 00:00:00"


def _events(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "user_events", columns)


# Rollups -------------------------------------------------------------------------------------

def shop_visits_hourly(spark, data_dir) -> DataFrame:
    return rollups.shop_visits_hourly(_events(spark, data_dir))


def approx_shop_visits_hourly(spark, data_dir) -> DataFrame:
    return rollups.approx_shop_visits_hourly(_events(spark, data_dir))


def user_activity_daily(spark, data_dir) -> DataFrame:
    return rollups.user_activity_daily(_events(spark, data_dir))


def location_heatmap_hourly(spark, data_dir) -> DataFrame:
    return rollups.location_heatmap_hourly(_events(spark, data_dir))


def monthly_shop_summary(spark, data_dir, month=None) -> DataFrame:
    return rollups.monthly_shop_summary(_events(spark, data_dir), month)


def approx_monthly_shop_summary(spark, data_dir, month=None) -> DataFrame:
    return rollups.approx_monthly_shop_summary(_events(spark, data_dir), month)


def shop_performance(spark, data_dir, as_of=DEFAULT_AS_OF, period_days=7) -> DataFrame:
    return rollups.shop_performance(_events(spark, data_dir), as_of, period_days)


def user_journeys(spark, data_dir, day=None) -> DataFrame:
    return rollups.user_journeys(_events(spark, data_dir), day)


# Time series ---------------------------------------------------------------------------------

def event_timeseries(spark, data_dir, metric="visits", granularity="hour", start=SERIES_START, end=SERIES_END,
                     shop=None, user_id=None) -> DataFrame:
    return timeseries.event_timeseries(_events(spark, data_dir), metric, granularity, start, end, shop, user_id)


def approx_unique_users_timeseries(spark, data_dir, start=SERIES_START, end=SERIES_END) -> DataFrame:
    return timeseries.approx_unique_users_timeseries(_events(spark, data_dir), "hour", start, end)


def rollup_timeseries(spark, data_dir, granularity="hour", metric="visits", start=SERIES_START,
                      end=SERIES_END) -> DataFrame:
    return timeseries.rollup_timeseries(_events(spark, data_dir), granularity, metric, start, end)


# Dashboards ----------------------------------------------------------------------------------

def aggregate_by_dimensions(spark, data_dir, dimensions=("poi_name",), metric="count", as_of=DEFAULT_AS_OF,
                            filters=None) -> DataFrame:
    return dashboards.aggregate_by_dimensions(_events(spark, data_dir), as_of, dimensions, metric, filters=filters)


def overview_counts(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboards.overview_counts(_events(spark, data_dir, ["event_time", "user_id"]),
                                      read_table(spark, data_dir, "shops", ["shop_id"]), as_of)


def facet_values(spark, data_dir) -> DataFrame:
    return dashboards.facet_values(read_table(spark, data_dir, "app_users", ["age", "profession"]),
                                   read_table(spark, data_dir, "shops", ["category", "shop_name"]))


def shop_popularity(spark, data_dir) -> DataFrame:
    return dashboards.shop_popularity(_events(spark, data_dir, ["poi_name"]))


def top_shops(spark, data_dir, as_of=DEFAULT_AS_OF, k=10, names=None) -> DataFrame:
    return dashboards.top_shops(_events(spark, data_dir, ["event_time", "poi_name"]), as_of, k, names)


def recent_hourly_visits(spark, data_dir, as_of=DEFAULT_AS_OF, k=100, names=None) -> DataFrame:
    return dashboards.recent_hourly_visits(_events(spark, data_dir, ["event_time", "poi_name"]), as_of, k, names)


def shops_in_bbox(spark, data_dir, south=45.45, west=9.17, north=45.48, east=9.21, category=None) -> DataFrame:
    return dashboards.shops_in_bbox(read_table(spark, data_dir, "shops"), south, west, north, east, category)


def select_shops(spark, data_dir, names=None) -> DataFrame:
    return dashboards.select_shops(read_table(spark, data_dir, "shops"), names)


def shop_points(spark, data_dir) -> DataFrame:
    return dashboards.shop_points(read_table(spark, data_dir, "shops"))


def user_directory(spark, data_dir) -> DataFrame:
    return dashboards.user_directory(read_table(spark, data_dir, "app_users"))


def categorize_by_name(spark, data_dir) -> DataFrame:
    return dashboards.categorize_by_name(read_table(spark, data_dir, "shops", ["shop_id", "shop_name"]))


# Shop reports --------------------------------------------------------------------------------

def _performance(spark, data_dir, as_of, period_days):
    return rollups.shop_performance(_events(spark, data_dir), as_of, period_days)


def latest_shop_metrics(spark, data_dir, as_of=DEFAULT_AS_OF, period_days=7, names=None) -> DataFrame:
    return shop_reports.latest_shop_metrics(_performance(spark, data_dir, as_of, period_days), as_of,
                                            period_days, names)


def shop_trends(spark, data_dir, as_of=DEFAULT_AS_OF, period_days=7, names=None) -> DataFrame:
    return shop_reports.shop_trends(_events(spark, data_dir, ["event_time", "poi_name"]), as_of, period_days, names)


def shop_performance_report(spark, data_dir, as_of=DEFAULT_AS_OF, period_days=7) -> DataFrame:
    return shop_reports.shop_performance_report(
        latest_shop_metrics(spark, data_dir, as_of, period_days), shop_trends(spark, data_dir, as_of, period_days))


def conversion_ranking(spark, data_dir, as_of=DEFAULT_AS_OF, period_days=7) -> DataFrame:
    return shop_reports.conversion_ranking(_performance(spark, data_dir, as_of, period_days), as_of, period_days)


def top_monthly_shops(spark, data_dir, as_of=DEFAULT_AS_OF, k=50) -> DataFrame:
    return shop_reports.top_monthly_shops(rollups.monthly_shop_summary(_events(spark, data_dir)), as_of, k)


def audience_report(spark, data_dir, as_of=DEFAULT_AS_OF, days=30) -> DataFrame:
    return visits.audience_report(_events(spark, data_dir), read_table(spark, data_dir, "app_users"),
                                  read_table(spark, data_dir, "shops", ["shop_name", "category"]), as_of, days)


def shop_dwell_times(spark, data_dir, max_gap_minutes=10) -> DataFrame:
    return visits.shop_dwell_times(_events(spark, data_dir), max_gap_minutes)


def message_returns(spark, data_dir, as_of=DEFAULT_AS_OF, days=7) -> DataFrame:
    return visits.message_returns(_events(spark, data_dir), as_of, days)


def visit_forecast(spark, data_dir, as_of="2026-12-25 00:00:00", out_dir=None) -> DataFrame:
    """Each shop's expected visits in the coming week; the error in the last known week goes to ``out_dir/forecast_error``."""
    events = _events(spark, data_dir, ["event_time", "poi_name"])
    visits.forecast_error(events, as_of).write.mode("append").parquet(f"{out_dir or scratch_path(spark, 'forecast')}/forecast_error")
    return visits.visit_forecast(events, as_of)


def yearly_visit_series(spark, data_dir, as_of=DEFAULT_AS_OF, raw_start="2026-10-01", shop=None) -> DataFrame:
    return visits.yearly_visit_series(read_table(spark, data_dir, "stored_monthly_summary"), _events(spark, data_dir),
                                      as_of, raw_start, shop)


# Users ---------------------------------------------------------------------------------------

def user_profiles(spark, data_dir, user_ids=None) -> DataFrame:
    return users.user_profiles(read_table(spark, data_dir, "app_users"), user_ids)


def user_recent_activity(spark, data_dir, as_of=DEFAULT_AS_OF, hours=24, user_ids=None) -> DataFrame:
    return users.user_recent_activity(_events(spark, data_dir), as_of, hours, user_ids)


def user_history(spark, data_dir, start=None, end=None) -> DataFrame:
    return users.user_history(rollups.user_activity_daily(_events(spark, data_dir)), start, end)


def user_activity_report(spark, data_dir, as_of=DEFAULT_AS_OF, start=None, end=None) -> DataFrame:
    return users.user_activity_report(_events(spark, data_dir), as_of, start, end)


def user_activity_report_range(spark, data_dir, as_of=DEFAULT_AS_OF, start="2026-12-01", end="2026-12-07") -> DataFrame:
    """The activity report with its history part limited to a range of days, both included."""
    return user_activity_report(spark, data_dir, as_of, start, end)


def user_stats(spark, data_dir, as_of=DEFAULT_AS_OF, period="day") -> DataFrame:
    return users.user_stats(_events(spark, data_dir), as_of, period)


def latest_positions(spark, data_dir) -> DataFrame:
    return users.latest_positions(_events(spark, data_dir))


def favorite_shops(spark, data_dir, k=5) -> DataFrame:
    return users.favorite_shops(_events(spark, data_dir, ["user_id", "poi_name"]), k)


def user_promotions(spark, data_dir, limit=10, offset=0) -> DataFrame:
    return users.user_promotions(_events(spark, data_dir), limit, offset)


def route_distance(spark, data_dir, start=None, end=None) -> DataFrame:
    return users.route_distance(_events(spark, data_dir), start, end)


def user_routes(spark, data_dir, as_of=DEFAULT_AS_OF, hours=24) -> DataFrame:
    return users.user_routes(_events(spark, data_dir), as_of, hours)


# Telemetry and logs --------------------------------------------------------------------------

def _samples(spark, data_dir):
    return read_table(spark, data_dir, "metric_samples")


def kafka_message_rates(spark, data_dir) -> DataFrame:
    return telemetry.kafka_message_rates(_samples(spark, data_dir))


def query_type_rates(spark, data_dir) -> DataFrame:
    return telemetry.query_type_rates(_samples(spark, data_dir))


def request_error_ratio(spark, data_dir) -> DataFrame:
    return telemetry.request_error_ratio(_samples(spark, data_dir))


def request_latency_avg(spark, data_dir) -> DataFrame:
    return telemetry.request_latency_avg(_samples(spark, data_dir))


def cache_hit_ratio(spark, data_dir) -> DataFrame:
    return telemetry.cache_hit_ratio(_samples(spark, data_dir))


def slow_query_time(spark, data_dir) -> DataFrame:
    return telemetry.slow_query_time(_samples(spark, data_dir))


def cpu_utilization(spark, data_dir) -> DataFrame:
    return telemetry.cpu_utilization(_samples(spark, data_dir))


def memory_utilization(spark, data_dir) -> DataFrame:
    return telemetry.memory_utilization(_samples(spark, data_dir))


def disk_utilization(spark, data_dir) -> DataFrame:
    return telemetry.disk_utilization(_samples(spark, data_dir))


def consumer_lag(spark, data_dir) -> DataFrame:
    return telemetry.consumer_lag(_samples(spark, data_dir))


def system_dashboard(spark, data_dir) -> DataFrame:
    return telemetry.system_dashboard(_samples(spark, data_dir).unionByName(read_table(spark, data_dir, "host_samples")))


def sustained_alerts(spark, data_dir) -> DataFrame:
    return telemetry.sustained_alerts(_samples(spark, data_dir))


def incident_report(spark, data_dir) -> DataFrame:
    alerts = store_rows(sustained_alerts(spark, data_dir), "alerts")
    return incidents.incident_report(alerts, read_table(spark, data_dir, "app_log_lines"))


def structure_app_logs(spark, data_dir) -> DataFrame:
    return logs.structure_app_logs(read_table(spark, data_dir, "app_log_lines"))


def structure_container_logs(spark, data_dir) -> DataFrame:
    return logs.structure_container_logs(read_table(spark, data_dir, "container_log_lines"))


# Shop catalogue ------------------------------------------------------------------------------

def normalize_osm_shops(spark, data_dir) -> DataFrame:
    return catalog.normalize_osm_shops(read_table(spark, data_dir, "osm_elements"))


def match_shops(spark, data_dir, fetched_at=None) -> DataFrame:
    """Feed rows of one fetch (default: the latest) matched to the stored catalogue."""
    feed = catalog.normalize_osm_shops(read_table(spark, data_dir, "osm_elements"))
    if fetched_at is None:
        latest = feed.agg(F.max("fetched_at").alias("fetched_at"))
        feed = feed.join(F.broadcast(latest), "fetched_at", "left_semi")
    else:
        feed = feed.filter(F.col("fetched_at") == F.lit(fetched_at).cast("timestamp"))
    return catalog.match_shops(feed, read_table(spark, data_dir, "shops")).select(
        "type", "osm_id", "shop_id", "distance_m")


def _catalog_run(spark, data_dir):
    return catalog_etl.run_catalog_etl(spark, read_table(spark, data_dir, "osm_elements"),
                                       read_table(spark, data_dir, "shops"))


def shop_catalog_etl(spark, data_dir) -> DataFrame:
    return _catalog_run(spark, data_dir)["catalogue"]


def merge_outcome_counts(spark, data_dir) -> DataFrame:
    return _catalog_run(spark, data_dir)["outcomes"]


def catalog_change_entries(spark, data_dir) -> DataFrame:
    return _catalog_run(spark, data_dir)["changes"]


def daily_shop_changes(spark, data_dir) -> DataFrame:
    return catalog.daily_shop_changes(read_table(spark, data_dir, "shops_change_log"))


def change_anomalies(spark, data_dir, today="2027-01-01", sigmas=2.0) -> DataFrame:
    return catalog.change_anomalies(read_table(spark, data_dir, "shops_change_log"), today, sigmas)


# Messages ------------------------------------------------------------------------------------

def _requests(spark, data_dir):
    return read_table(spark, data_dir, "message_requests")


def message_segments(spark, data_dir) -> DataFrame:
    return messages.message_segments(_requests(spark, data_dir))


def template_messages(spark, data_dir) -> DataFrame:
    return messages.template_messages(_requests(spark, data_dir))


def build_prompts(spark, data_dir) -> DataFrame:
    return messages.build_prompts(_requests(spark, data_dir))


def sticky_messages(spark, data_dir) -> DataFrame:
    return messages.sticky_messages(_requests(spark, data_dir))


def message_reuse(spark, data_dir) -> DataFrame:
    return messages.message_reuse(_requests(spark, data_dir))


def message_reuse_stats(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return messages.message_reuse_stats(messages.message_reuse(_requests(spark, data_dir), with_ttl=True), as_of)


def message_service(spark, data_dir, generator=None) -> DataFrame:
    return messages.message_service(_requests(spark, data_dir), generator, store=lambda df: store_rows(df, "messages")).drop("generated_at")


def message_service_generator(spark, data_dir) -> DataFrame:
    """The message service with a stand-in generator that repeats its prompt, to check which text goes where."""
    requests = _requests(spark, data_dir)
    return messages.message_service(requests, lambda prompt: " " + prompt + "\n", store=lambda df: store_rows(df, "messages"),
                                    prompts=messages.plain_prompts(requests)).drop("generated_at")


def generate_messages(spark, data_dir, generator=None, texts_dir=None) -> DataFrame:
    """Messages for every generation of the reuse plan (templates when no generator is given).

    Texts are kept under ``texts_dir``; a later run with the same folder asks the generator only for what is missing.
    """
    requests = _requests(spark, data_dir)
    gens = messages.message_reuse(requests).filter("status = 'generated'").select("request_id")
    prompts = (messages.build_prompts(requests.join(shuffled(gens), "request_id", "left_semi"))
               .join(shuffled(messages.template_messages(requests).select("request_id", F.col("message").alias("fallback"))),
                     "request_id"))
    return messages.generate_missing(prompts, generator, messages.text_ledger(spark, texts_dir or scratch_path(spark, "texts")))


# Calendar and the catalogue job's run decision -----------------------------------------------

def tag_retail_calendar(spark, data_dir) -> DataFrame:
    days = _events(spark, data_dir, ["event_time"]).select(F.to_date("event_time").alias("day")).distinct()
    return calendar.tag_retail_calendar(days, read_table(spark, data_dir, "holidays"))


def etl_run_decision(spark, data_dir, today="2027-01-01", last_success="2026-12-28 05:00:00") -> DataFrame:
    return catalog_etl.etl_run_decision(read_table(spark, data_dir, "shops_change_log"),
                                        read_table(spark, data_dir, "holidays"), today, last_success)


def shop_history(spark, data_dir) -> DataFrame:
    return catalog.shop_history(read_table(spark, data_dir, "shops_change_log"), read_table(spark, data_dir, "shops"))


def merge_duplicate_shops(spark, data_dir, as_of=DEFAULT_AS_OF, out_dir=None) -> DataFrame:
    return catalog_etl.merge_duplicate_shops(spark, read_table(spark, data_dir, "shops"), as_of, out_dir)


def upsert_shops(spark, data_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Upsert the latest map-data fetch into the stored catalogue, under shop ids.

    Map elements have ids of their own kind. An element takes the id of the stored shop that it matches by name and
    place, or else the next free shop id in feed order.
    """
    shops = read_table(spark, data_dir, "shops")
    feed = catalog.normalize_osm_shops(read_table(spark, data_dir, "osm_elements"))
    latest = feed.agg(F.max("fetched_at").alias("fetched_at"))
    matched = store_rows(catalog.match_shops(feed.join(F.broadcast(latest), "fetched_at", "left_semi"), shops), "matched")
    fresh = dashboards.global_row_number(matched.filter("shop_id is null").withColumn("_type", catalog.feed_order()),
                                         ["_type", "osm_id"], "_n").drop("_type")
    top = shops.agg(F.coalesce(F.max("shop_id"), F.lit(0))).scalar()
    incoming = matched.filter("shop_id is not null").unionByName(fresh.withColumn("shop_id", top + F.col("_n")).drop("_n"))
    return sinks.upsert_shops(shops, incoming.withColumnRenamed("name", "shop_name"), as_of)


# Pings, enrichment, replay -------------------------------------------------------------------

def _feed(spark, data_dir):
    return read_table(spark, data_dir, "ping_feed")


def parse_pings(spark, data_dir) -> DataFrame:
    return pings.parse_pings(_feed(spark, data_dir))


def ping_rejects(spark, data_dir) -> DataFrame:
    return pings.ping_rejects(_feed(spark, data_dir))


def replay_pings(spark, data_dir, start="2027-01-03 00:00:00", end="2027-01-05 12:00:00", user_ids=None) -> DataFrame:
    return pings.replay_pings(_feed(spark, data_dir), start, end, user_ids)


def nearest_shop(spark, data_dir) -> DataFrame:
    valid = pings.parse_pings(_feed(spark, data_dir))
    return nearest.nearest_shop(valid, read_table(spark, data_dir, "shops")).select(
        "kafka_partition", "kafka_offset", "user_id", "event_time", "shop_id", "shop_name", "category", "distance_m")


def ping_notifications(spark, data_dir, generator=None, out_dir=None) -> DataFrame:
    return notifications.notify(spark, _feed(spark, data_dir), read_table(spark, data_dir, "shops"),
                                read_table(spark, data_dir, "app_users"), out_dir or scratch_path(spark, "notifications"), generator)


def notification_prompts(spark, data_dir, out_dir=None) -> DataFrame:
    return notifications.prompts_due(_feed(spark, data_dir), read_table(spark, data_dir, "shops"),
                                     read_table(spark, data_dir, "app_users"), out_dir or scratch_path(spark, "notifications"))


def incremental_shop_visits(spark, data_dir, out_dir=None) -> DataFrame:
    """Replay the feed day by day into the stored hourly visits; what each day's run changed."""
    return daily_visits.replay_days(spark, _feed(spark, data_dir), read_table(spark, data_dir, "shops"),
                                    out_dir or scratch_path(spark, "daily_visits")).changes()


def ping_delivery_report(spark, data_dir) -> DataFrame:
    return feed_health.ping_delivery_report(_feed(spark, data_dir))


ERASED_TABLES = ("app_users", "user_events", "message_requests", "ping_feed", "app_log_lines", "container_log_lines")


def erase_users(spark, data_dir, user_ids=(7, 9, 13, 81), as_of=DEFAULT_AS_OF, out_dir=None) -> DataFrame:
    return erasure.erase_users(spark, {name: read_table(spark, data_dir, name) for name in ERASED_TABLES}, list(user_ids), as_of,
                               out_dir or scratch_path(spark, "without_users"))


def _dims(spark, data_dir):
    return read_table(spark, data_dir, "shops"), read_table(spark, data_dir, "app_users", ["user_id"])


def backfill_events(spark, data_dir, start="2027-01-03 00:00:00", end="2027-01-05 12:00:00", user_ids=None,
                    events_path=None) -> DataFrame:
    """Enrich a replayed range and replace its events (by event id) in the events table."""
    shops, users_ = _dims(spark, data_dir)
    # stored, so that the events table and the returned rows share one enrichment run
    events = store_rows(enrichment.enrich_pings(pings.replay_pings(_feed(spark, data_dir), start, end, user_ids), shops, users_), "events")
    sinks.write_events(spark, events, events_path or scratch_path(spark, "user_events"))
    return events


def rebuild_user_state(spark, data_dir, user_ids=None, as_of="2027-01-08 00:00:00", days=30,
                       events_path=None) -> DataFrame:
    """Replay the last ``days`` days of pings for chosen users (default: every known user)."""
    shops, users_ = _dims(spark, data_dir)
    valid = pings.parse_pings(_feed(spark, data_dir)).filter(
        (F.col("event_time") >= F.lit(as_of).cast("timestamp") - F.make_dt_interval(days=F.lit(days)))
        & (F.col("event_time") <= F.lit(as_of).cast("timestamp")))
    wanted = users_.select("user_id").distinct() if user_ids is None else spark.createDataFrame(
        [(int(u),) for u in user_ids], "user_id bigint")
    valid = valid.join(wanted, "user_id", "left_semi")
    events = store_rows(enrichment.enrich_pings(valid, shops, users_), "events")
    sinks.write_events(spark, events, events_path or scratch_path(spark, "user_events"))
    return events.groupBy("user_id").agg(F.countDistinct("event_id").alias("events_reprocessed"))


def refresh_periodic_summaries(spark, data_dir, as_of=DEFAULT_AS_OF, out_dir=None) -> DataFrame:
    return summaries.refresh_periodic_summaries(spark, _events(spark, data_dir), as_of,
                                                out_dir or scratch_path(spark, "summaries"))


# Streams -------------------------------------------------------------------------------------

def _stream_source(data_dir: str, name: str) -> str:
    """A stored table, be it one file or a folder of files; as a pattern, because a stream's plain path must be a folder."""
    return f"{data_dir}/{{{name}}}.parquet"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def enrich_ping_stream(spark, data_dir, out_dir=None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "stream")
    _run(streams.enrich_ping_stream(spark, _stream_source(data_dir, "ping_feed"),
                                    lambda: read_table(spark, data_dir, "shops"),
                                    lambda: read_table(spark, data_dir, "app_users", ["user_id"]), out_dir))
    return sinks.read_events(spark, f"{out_dir}/user_events")


def _stream_rollup(spark, data_dir, name, out_dir=None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "stream")
    _run(streams.stream_rollup(spark, name, _stream_source(data_dir, "user_events"), out_dir))
    return streams.read_rollup(spark, name, out_dir)


def stream_shop_visits_hourly(spark, data_dir) -> DataFrame:
    return _stream_rollup(spark, data_dir, "shop_visits_hourly")


def stream_user_activity_daily(spark, data_dir) -> DataFrame:
    return _stream_rollup(spark, data_dir, "user_activity_daily")


def stream_location_heatmap_hourly(spark, data_dir) -> DataFrame:
    return _stream_rollup(spark, data_dir, "location_heatmap_hourly")


def stream_latest_positions(spark, data_dir) -> DataFrame:
    return _stream_rollup(spark, data_dir, "latest_positions")


def new_notifications(spark, data_dir, out_dir=None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "stream")
    _run(streams.new_notifications(spark, _stream_source(data_dir, "user_events"), out_dir))
    return spark.read.schema("user_id bigint, message string, event_time timestamp").parquet(f"{out_dir}/new_notifications")


def stream_message_reuse(spark, data_dir, out_dir=None) -> DataFrame:
    out_dir = out_dir or scratch_path(spark, "stream")
    _run(streams.stream_message_reuse(spark, _stream_source(data_dir, "message_requests"), out_dir))
    return streams.read_message_reuse(spark, out_dir)
