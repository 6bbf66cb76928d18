"""Writers for the stored tables: event upserts by added files, and partition-replacing refreshes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingwise.schemas import USER_EVENTS
from pingwise.sources.versions import VersionedTable

EVENT_COLUMNS = ["event_id", "event_time", "user_id", "latitude", "longitude", "poi_range", "poi_name", "poi_info"]


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the partitions present in ``df``; other partitions and files stay."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def events_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, T.StructType([*USER_EVENTS.fields, T.StructField("event_date", T.DateType())]), ["event_id"], "event_date")


def write_events(spark: SparkSession, events: DataFrame, path: str, batch: str | None = None) -> None:
    """Add enriched events, partitioned by event date; each replaces the stored row with its ``event_id``.

    Only the new rows are written. A ``batch`` of the same name is stored once; without a name every call is a batch of its own.
    """
    rows = events.select(*EVENT_COLUMNS).dropDuplicates(["event_id"]).withColumn("event_date", F.to_date("event_time"))
    events_table(spark, path).append(rows, batch or uuid.uuid4().hex)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The newest row of every event."""
    return events_table(spark, path).current().select(*EVENT_COLUMNS)


def refresh_rollup(rows: DataFrame, path: str, partition_col: str) -> None:
    """Store a periodic summary: the partitions it covers are replaced by the newest refresh."""
    overwrite_partitions(rows, path, partition_col)


def upsert_shops(current: DataFrame, incoming: DataFrame, as_of) -> DataFrame:
    """Insert incoming shops; on an equal ``shop_id`` overwrite name, address, category and point.

    Updated rows get ``updated_at = as_of``; inserted rows get both audit times.
    Of several incoming rows with one id the greatest in column order counts, so a shop never
    doubles. Returns the new catalogue snapshot (write it to a new path).
    """
    at = F.lit(as_of).cast("timestamp")
    inc = (incoming.groupBy("shop_id")
           .agg(F.max(F.struct(F.col("shop_name").alias("_n"), F.col("address").alias("_a"), F.col("category").alias("_c"),
                               F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))).alias("_i"))
           .select("shop_id", "_i.*"))
    present_new = F.col("_in").isNotNull()
    j = current.withColumn("_cur", F.lit(True)).join(inc.withColumn("_in", F.lit(True)), "shop_id", "full_outer")

    def pick(new, old):
        return F.when(present_new, F.col(new)).otherwise(F.col(old))

    return j.select("shop_id", pick("_n", "shop_name").alias("shop_name"), pick("_a", "address").alias("address"),
                    pick("_c", "category").alias("category"), pick("_lat", "lat").alias("lat"),
                    pick("_lon", "lon").alias("lon"),
                    F.when(F.col("_cur").isNull(), at).otherwise(F.col("created_at")).alias("created_at"),
                    F.when(present_new, at).otherwise(F.col("updated_at")).alias("updated_at"))
