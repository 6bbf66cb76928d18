"""The shop catalogue job: merge each map-data fetch, in time order, into the catalogue.

Every fetch writes a new catalogue snapshot and appends its change-log entries;
the snapshot being read is never overwritten. Classification, ids and change
entries of a fetch are materialised once so that later steps do not recompute
the ordered merge.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingwise.functions.time import ts
from pingwise.operators import catalog
from pingwise.schemas import NEW_IMAGE
from pingwise.session import shared_dir, shuffled, store_rows

CATALOGUE_COLUMNS = ["shop_id", "shop_name", "address", "category", "lat", "lon", "created_at", "updated_at"]


def fetch_times(elements: DataFrame) -> list:
    """The distinct fetch times, oldest first (one value per fetch)."""
    return [r[0] for r in elements.select("fetched_at").distinct().orderBy("fetched_at").collect()]


def run_catalog_etl(spark: SparkSession, elements: DataFrame, catalogue: DataFrame, out_dir: str | None = None,
                    times: list | None = None) -> dict[str, DataFrame]:
    """Merge every fetch of ``elements`` into ``catalogue``.

    Returns ``catalogue`` (the final snapshot), ``changes`` (change-log entries of
    all fetches), ``outcomes`` (rows per fetch and outcome) and ``classified``
    (every feed row with its outcome). Per fetch, the classified rows and the new
    snapshot are written under ``out_dir`` (default: a new folder in the shared
    checkpoint folder); change entries and counts are derived from the written
    classified rows.
    """
    out_dir = out_dir or os.path.join(shared_dir(spark), "catalog", uuid.uuid4().hex[:12])
    normalized = catalog.normalize_osm_shops(elements)
    times = fetch_times(elements) if times is None else times
    current = catalogue.select(*CATALOGUE_COLUMNS)
    classified_path = os.path.join(out_dir, "classified")
    for i, fetched_at in enumerate(times):
        feed = normalized.filter(F.col("fetched_at") == ts(F.lit(fetched_at)))
        classified = catalog.classify_fetch(feed, current).checkpoint()
        new_ids = catalog.assign_new_ids(classified, current)
        fetch_path = os.path.join(classified_path, f"fetch={i + 1:04d}")
        catalog.with_shop_ids(classified, new_ids).write.parquet(fetch_path)
        stored = spark.read.parquet(fetch_path)
        snapshot = os.path.join(out_dir, f"shops_v{i + 1:04d}")
        ids = stored.filter(F.col("_new_id").isNotNull()).select("_rid", "_new_id")
        catalog.apply_fetch(current, stored.drop("_new_id", "_owner_id"), ids, fetched_at).write.parquet(snapshot)
        current = spark.read.parquet(snapshot)
    if not times:
        return {"catalogue": current, "changes": None, "outcomes": None, "classified": None}
    everything = spark.read.parquet(classified_path)
    changes = catalog.change_entries_with_ids(everything)
    return {
        "catalogue": current,
        "changes": changes,
        "outcomes": catalog.outcome_counts(everything),
        "classified": everything.select("fetched_at", "type", "osm_id", "name", "address", "category", "lat", "lon",
                                        "outcome", F.col("_target_shop").alias("shop_id")),
    }


def merge_duplicate_shops(spark: SparkSession, shops: DataFrame, as_of, out_dir: str | None = None) -> DataFrame:
    """Clean the catalogue of copies and return where each shop went.

    Writes a new snapshot of the kept shops (``shops``) and a DELETE entry for each removed one
    (``changes``) under ``out_dir``, by default a new folder in the shared checkpoint folder.
    """
    out_dir = out_dir or os.path.join(shared_dir(spark), "catalog", uuid.uuid4().hex[:12])
    merged = store_rows(catalog.duplicate_shops(shops), "merged")
    removed = shuffled(merged.filter("kept_shop_id != shop_id").select("shop_id"))
    shops.join(removed, "shop_id", "left_anti").select(*CATALOGUE_COLUMNS).write.parquet(os.path.join(out_dir, "shops"))
    image = F.struct(F.col("shop_name").alias("name"), "address", "category")
    (shops.join(removed, "shop_id").select("shop_id", F.lit("DELETE").alias("change_type"), ts(as_of).alias("change_time"),
                                           image.alias("old_values"), F.lit(None).cast(NEW_IMAGE).alias("new_values"))
     .write.mode("append").parquet(os.path.join(out_dir, "changes")))
    return merged


def etl_run_decision(change_log: DataFrame, holidays: DataFrame, today, last_success=None) -> DataFrame:
    """Whether the catalogue job runs today and why: first run, calendar period, weekly, anomaly.

    The first rule that holds wins; with none, ``run`` is false and ``reason`` NULL.
    """
    from pingwise.functions.calendar import tag_retail_calendar
    spark = change_log.sparkSession
    day = spark.range(1).select(F.to_date(F.lit(today)).alias("day"))
    period = tag_retail_calendar(day, holidays).select("period")
    anomaly = catalog.change_anomalies(change_log, today).select("anomaly")
    midnight = F.to_date(F.lit(today)).cast("timestamp")
    if last_success is None:
        weekly = F.lit(False)
        first = F.lit(True)
    else:
        elapsed_days = F.floor((F.unix_seconds(midnight) - F.unix_seconds(F.lit(last_success).cast("timestamp"))) / 86400)
        weekly = elapsed_days >= 7
        first = F.lit(False)
    joined = period.select("period", anomaly.scalar().alias("anomaly"))
    reason = (F.when(first, "first_run").when(F.col("period").isNotNull(), "calendar").when(weekly, "weekly")
              .when(F.coalesce(F.col("anomaly"), F.lit(False)), "anomaly"))
    return joined.select(reason.isNotNull().alias("run"), reason.alias("reason"))
