"""The periodic summary refresh: monthly, performance and journey summaries.

Each summary is stored partitioned by its period (for performance, the instant
at which it ends); a refresh replaces the partitions it recomputes, so the
newest refresh of a key wins, other periods stay, and a rerun changes no counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingwise.operators import rollups
from pingwise.sources.sinks import refresh_rollup


def refresh_periodic_summaries(spark: SparkSession, events: DataFrame, as_of, out_dir: str,
                               period_days: int = 7) -> DataFrame:
    """Rebuild and store the three summaries; return ``(summary, row_count)``, the stored rows of this refresh."""
    monthly = rollups.monthly_shop_summary(events, calculated_at=as_of)
    perf = rollups.shop_performance(events, as_of, period_days, updated_at=as_of)
    journeys = rollups.user_journeys(events, created_at=as_of)
    targets = [("monthly_shop_summary", monthly, "month", "calculated_at"),
               ("shop_performance_metrics", perf, "period_end", "updated_at"),
               ("user_journey_summary", journeys, "journey_date", "created_at")]
    counts = []
    for name, rows, part, refreshed in targets:
        path = os.path.join(out_dir, name)
        refresh_rollup(rows, path, part)
        counts.append((name, spark.read.schema(rows.schema).parquet(path)
                       .filter(F.col(refreshed) == F.lit(as_of).cast("timestamp")).count()))
    return spark.createDataFrame(counts, "summary string, row_count bigint")
