"""The daily run that takes in one day's ping records and keeps the stored hourly shop visits current."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingwise.operators.nearest import Places, nearest_shop, shop_places
from pingwise.plans.stored_rollups import StoredRollup
from pingwise.session import store_rows, temporary_tables
from pingwise.sources.pings import parse_pings
from pingwise.sources.versions import VersionedTable

#: What makes two pings one event.
EVENT = ["user_id", "event_time_us", "latitude", "longitude"]
#: Events further than this from every shop are failed position fixes.
FAILED_FIX_M = 20_000.0


class DailyVisits:
    """The events received so far and the visits they add up to, both under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.received = VersionedTable(spark, os.path.join(path, "received"), T.StructType.fromDDL(
            "user_id bigint, event_time_us timestamp, latitude double, longitude double, event_time timestamp, poi_name string, "
            "poi_range double, event_day date"), EVENT, "event_day")
        self.visits = StoredRollup(spark, "shop_visits_hourly", os.path.join(path, "visits"))

    def run(self, records: DataFrame, shops: DataFrame | Places, run_date: str) -> None:
        """Take in the records of one day; a run that was completed before changes nothing, an interrupted one is finished.

        An event counts in the run that receives it first, on the day it happened. Only the days that new records touch are read.
        """
        with temporary_tables(self.spark):
            if run_date not in {p.batch for p in self.received.parts()}:
                events = store_rows(parse_pings(records).select(*EVENT, "event_time", F.to_date("event_time").alias("event_day"))
                                    .dropDuplicates(EVENT), "events")
                days = [day for day, in events.select("event_day").distinct().collect()]
                known = self.received.current().filter(F.col("event_day").isin(days)).select(*EVENT)
                matched = nearest_shop(events.join(known, EVENT, "left_anti"), shops)
                self.received.append(matched.withColumnsRenamed({"shop_name": "poi_name", "distance_m": "poi_range"}), run_date)
            new = self.received.history(run_date)
            self.visits.add(new.filter(F.col("poi_range") <= FAILED_FIX_M), run_date)

    def changes(self) -> DataFrame:
        """The rows that each run changed: ``run_date`` and the visits of a shop and hour as of that run."""
        return self.visits.history().withColumn("batch", F.to_date("batch")).withColumnRenamed("batch", "run_date")

    def current(self) -> DataFrame:
        """The visits over everything received."""
        return self.visits.current()


def replay_days(spark: SparkSession, feed: DataFrame, shops: DataFrame, path: str) -> DailyVisits:
    """One run for each UTC date on which the broker took in records, in order."""
    store, places = DailyVisits(spark, path), shop_places(shops)
    for day, in feed.select(F.to_date("broker_time").alias("day")).distinct().orderBy("day").collect():
        start = F.lit(day).cast("timestamp")
        arrived = feed.filter((F.col("broker_time") >= start) & (F.col("broker_time") < start + F.expr("INTERVAL 1 DAY")))
        store.run(arrived, places, day.isoformat())
    return store
