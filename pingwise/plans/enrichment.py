"""Batch enrichment: valid pings -> nearest shop -> message when close -> event rows.

The same function runs on a whole feed, on a replayed range and on each
streaming micro-batch, so stream and batch give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingwise.operators.messages import template_name, template_text
from pingwise.operators.nearest import nearest_shop
from pingwise.operators.users import user_profiles

MESSAGE_RADIUS_M = 200.0


def event_id() -> F.Column:
    """Deterministic id from user, full-precision payload time and coordinates."""
    return F.xxhash64(F.col("user_id"), F.col("event_time_us"), F.col("latitude"), F.col("longitude"))


def proximity_message(category: F.Column, name: F.Column) -> F.Column:
    """The message for an in-range ping: its shop category's template naming the shop."""
    return template_text(template_name(category), name)


def flag_proximity(matched: DataFrame, radius_m: float = MESSAGE_RADIUS_M) -> DataFrame:
    """Add ``in_range``: the nearest shop is within ``radius_m`` (inclusive). Rows are kept either way."""
    return matched.withColumn("in_range", F.coalesce(F.col("distance_m") <= radius_m, F.lit(False)))


def attach_profile(flagged: DataFrame, users: DataFrame) -> DataFrame:
    """Left-join each row to its user's profile (one per user); unknown users keep the row with NULLs.

    ``known_user`` tells whether the user exists. Profile fields carried inside a
    ping are not used.
    """
    profiles = user_profiles(users) if "registration_time" in users.columns else (
        users.select("user_id").distinct())
    return (flagged.join(profiles.withColumn("known_user", F.lit(True)), "user_id", "left")
            .withColumn("known_user", F.coalesce(F.col("known_user"), F.lit(False))))


def enrich_pings(pings: DataFrame, shops: DataFrame, users: DataFrame,
                 radius_m: float = MESSAGE_RADIUS_M) -> DataFrame:
    """Event rows for parsed pings: one per distinct event id.

    ``poi_range`` is metres to the nearest shop at any distance, ``poi_name`` its
    name ('' when NULL), and ``poi_info`` a message exactly when the shop is
    within ``radius_m`` and the user is known. Redelivered copies collapse first,
    so each distinct ping is matched once.
    """
    distinct_pings = (pings.withColumn("event_id", event_id()).dropDuplicates(["event_id"])
                      .select("event_id", "event_time", "user_id", "latitude", "longitude"))
    enriched = attach_profile(flag_proximity(nearest_shop(distinct_pings, shops), radius_m),
                              users.select("user_id"))
    return enriched.select(
        "event_id", "event_time", "user_id", "latitude", "longitude",
        F.col("distance_m").alias("poi_range"),
        F.coalesce(F.col("shop_name"), F.lit("")).alias("poi_name"),
        F.when(F.col("in_range") & F.col("known_user"),
               proximity_message(F.col("category"), F.col("shop_name"))).otherwise(F.lit("")).alias("poi_info"))
