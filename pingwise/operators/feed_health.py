"""How well the ping feed delivers: losses, rejections, repetitions and delays by partition and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingwise.sources.pings import parse_ping_values

#: Offsets that are compared in one task, so that a busy partition spreads over many.
OFFSETS = 1_000_000


def _missing_offsets(feed: DataFrame) -> DataFrame:
    """``kafka_partition, kafka_offset, missing``: offsets that are absent below each one that is present."""
    present = feed.select("kafka_partition", "kafka_offset", F.floor(F.col("kafka_offset") / OFFSETS).alias("_run")).distinct()
    last = Window.partitionBy("kafka_partition").orderBy("_run")
    runs = (present.groupBy("kafka_partition", "_run").agg(F.max("kafka_offset").alias("_last"))
            .select("kafka_partition", "_run", F.lag("_last").over(last).alias("_before")))
    inside = Window.partitionBy("kafka_partition", "_run").orderBy("kafka_offset")
    below = F.coalesce(F.lag("kafka_offset").over(inside), "_before")
    return present.join(runs, ["kafka_partition", "_run"]).select(
        "kafka_partition", "kafka_offset", F.coalesce(F.col("kafka_offset") - below - 1, F.lit(0)).alias("missing"))


def ping_delivery_report(feed: DataFrame) -> DataFrame:
    """Per partition and hour of arrival: records, rejected and redelivered ones, missing offsets, and delays in seconds.

    A valid record is redelivered if an equal ping came before it, on whichever partition. Delays run from the ping to its first
    arrival. Medians and percentiles are values that occur; each hour's delays are sorted as a stream, so no hour must fit in memory.
    """
    group = ["kafka_partition", "hour"]
    parsed = parse_ping_values(feed).select("kafka_partition", "kafka_offset", "broker_time", "reason", "user_id", "event_time_us",
                                            "latitude", "longitude", F.date_trunc("hour", "broker_time").alias("hour"))
    same = Window.partitionBy("user_id", "event_time_us", "latitude", "longitude").orderBy("broker_time", "kafka_partition", "kafka_offset")
    valid = parsed.filter("reason is null").withColumn("first", F.row_number().over(same) == 1)
    delay = (F.unix_micros("broker_time") - F.unix_micros("event_time_us")) / 1e6
    by_delay = Window.partitionBy(*group).orderBy("delay")
    delays = valid.filter("first").select(*group, delay.alias("delay")).withColumns({
        "at": F.row_number().over(by_delay), "n": F.count(F.lit(1)).over(Window.partitionBy(*group))})

    def least(percent: int):
        return F.min(F.when(100 * F.col("at") >= percent * F.col("n"), F.col("delay")))

    delays = delays.groupBy(*group).agg(least(50).alias("median_delay_s"), least(99).alias("p99_delay_s"), F.max("delay").alias("max_delay_s"))
    again = valid.filter("not first").groupBy(*group).agg(F.count(F.lit(1)).alias("redelivered"))
    all_records = (parsed.join(_missing_offsets(feed), ["kafka_partition", "kafka_offset"]).groupBy(*group)
                   .agg(F.count(F.lit(1)).alias("records"), F.count("reason").alias("rejected"), F.sum("missing").alias("missing_offsets")))
    return all_records.join(again, group, "left").join(delays, group, "left").select(
        *group, "records", "rejected", F.coalesce("redelivered", F.lit(0)).alias("redelivered"), "missing_offsets",
        "median_delay_s", "p99_delay_s", "max_delay_s")
