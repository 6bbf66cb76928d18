"""The notification job: from raw pings to a message for every known user near a shop."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingwise.operators.dashboards import global_row_number
from pingwise.operators.messages import build_prompts, message_reuse, message_service, sticky_messages
from pingwise.operators.nearest import nearest_shop
from pingwise.operators.users import user_profiles
from pingwise.plans.enrichment import MESSAGE_RADIUS_M, event_id
from pingwise.session import store_rows
from pingwise.sources import pings, sinks

#: What makes two pings one event, in the order in which requests are served.
EVENT = ["event_time_us", "user_id", "latitude", "longitude"]


def message_requests(matched: DataFrame, users: DataFrame, radius_m: float = MESSAGE_RADIUS_M) -> DataFrame:
    """One message request per event of a known user within ``radius_m`` of its nearest shop, numbered in time order."""
    near = matched.filter(F.col("distance_m") <= radius_m).join(user_profiles(users), "user_id")

    def text(column: str):
        return F.coalesce(column, F.lit(""))

    return global_row_number(near, EVENT, "request_id").select(
        "request_id", F.col("event_time_us").alias("request_time"), "user_id", "latitude", "longitude", "shop_id",
        F.struct("age", text("profession").alias("profession"), text("interests").alias("interests")).alias("profile"),
        F.struct(text("shop_name").alias("name"), text("category").alias("category"), F.concat(F.round("distance_m").cast("long"), F.lit("m dall'utente")).alias("description")).alias("poi"), "distance_m")


def _requests(feed: DataFrame, shops: DataFrame, users: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Every event with its nearest shop, and the message requests among them; rejected records are stored with their reason."""
    pings.ping_rejects(feed).write.mode("append").parquet(os.path.join(out_dir, "rejected"))
    events = pings.parse_pings(feed).select(*EVENT, "event_time").dropDuplicates(EVENT)
    matched = store_rows(nearest_shop(events, shops), "matched")
    return matched, store_rows(message_requests(matched, users), "requests")


def prompts_due(feed: DataFrame, shops: DataFrame, users: DataFrame, out_dir: str) -> DataFrame:
    """One prompt for each text that :func:`notify` would have generated for a feed, with what the prompt says.

    Users who were already told about a shop and segments with a live message need none.
    """
    _, requests = _requests(feed, shops, users, out_dir)
    fresh = requests.join(sticky_messages(requests).filter("not sticky").select("request_id"), "request_id", "left_semi")
    due = message_reuse(fresh).filter("status = 'generated'").select("request_id", "segment_key")
    return (requests.join(due, "request_id").join(build_prompts(requests).select("request_id", "prompt"), "request_id")
            .select("user_id", F.col("request_time").alias("event_time_us"), "latitude", "longitude", "shop_id", "segment_key", "profile.*",
                    F.col("poi.name").alias("shop_name"), "poi.category", "distance_m", "prompt"))


def notify(spark: SparkSession, feed: DataFrame, shops: DataFrame, users: DataFrame, out_dir: str,
           generator: Callable[[str], str] | None = None) -> DataFrame:
    """Messages due for a feed: one row per event near a shop, with the request that its message was written for.

    Rejected records go to ``rejected`` under ``out_dir`` with their reason, and every event to
    ``user_events``, with an empty message where none is due. Delivered copies count as one event.
    """
    matched, requests = _requests(feed, shops, users, out_dir)
    answers = message_service(requests, generator, store=lambda df: store_rows(df, "messages"))
    sent = store_rows(requests.select("request_id", F.col("request_time").alias("event_time_us"), "user_id", "latitude",
                                      "longitude", "shop_id").join(answers, "request_id"), "sent")
    stored = (matched.join(sent.select(*EVENT, "message"), EVENT, "left").select(
        event_id().alias("event_id"), "event_time", "user_id", "latitude", "longitude", F.col("distance_m").alias("poi_range"),
        F.coalesce("shop_name", F.lit("")).alias("poi_name"), F.coalesce("message", F.lit("")).alias("poi_info")))
    sinks.write_events(spark, stored, os.path.join(out_dir, "user_events"))
    return sent.select("user_id", "event_time_us", "latitude", "longitude", "shop_id", "segment_key", "source",
                       "generated_at", "message")
