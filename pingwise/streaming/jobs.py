"""Streaming jobs over file sources (landed topic records, stored events, message requests).

A Kafka source gives the same ``value`` column as the landed ping records; pass
``spark.readStream.format("kafka")...`` output to the same functions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pingwise.operators import messages
from pingwise.plans.enrichment import enrich_pings
from pingwise.plans.stored_rollups import ROLLUPS, StoredRollup
from pingwise.schemas import MESSAGE_REQUESTS, PING_FEED, USER_EVENTS
from pingwise.session import store_rows, temporary_tables
from pingwise.sources.pings import parse_ping_values, PARSED_COLUMNS
from pingwise.sources.sinks import write_events
from pingwise.sources.tables import spread_small
from pingwise.sources.versions import VersionedTable

RUN_ONCE = {"availableNow": True}


def _read_stream(spark: SparkSession, schema, source, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``source``: a folder, or ``(folder, file name pattern)``."""
    folder, pattern = (source, None) if isinstance(source, str) else source
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(df_writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or RUN_ONCE))
    return w.start()


# Enrichment ----------------------------------------------------------------------------------

def enrich_ping_stream(spark: SparkSession, feed_source, load_shops, load_users, out_dir: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Read ping records as a stream; quarantine invalid ones and upsert enriched events.

    ``load_shops`` and ``load_users`` return the current dimension snapshots and
    are called for every micro-batch, so catalogue and user changes are seen as
    they happen. Events go to ``out_dir/user_events`` (partitioned by event date; the newest
    row of an event id counts, and a replayed micro-batch changes nothing); rejected
    records to ``out_dir/ping_rejects`` (one partition per micro-batch).
    """
    events_path = os.path.join(out_dir, "user_events")
    rejects_path = os.path.join(out_dir, "ping_rejects")

    def per_batch(batch: DataFrame, epoch: int) -> None:
        with temporary_tables(spark):
            enrich(batch, epoch)

    def enrich(batch: DataFrame, epoch: int) -> None:
        parsed = parse_ping_values(spread_small(batch)).persist()
        (parsed.filter(F.col("reason").isNotNull())
         .select("kafka_partition", "kafka_offset", "broker_time", "value", "reason", F.lit(epoch).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(rejects_path))
        valid = parsed.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)
        write_events(spark, enrich_pings(valid, load_shops(), load_users()), events_path, f"stream-{epoch}")
        parsed.unpersist()

    stream = _read_stream(spark, PING_FEED, feed_source)
    return _start(stream.writeStream.foreachBatch(per_batch), os.path.join(out_dir, "_checkpoint_enrich"), trigger)


# Rollups kept current ------------------------------------------------------------------------

def _positions(spark: SparkSession, out_dir: str) -> VersionedTable:
    schema = "user_id bigint, event_time timestamp, event_id bigint, latitude double, longitude double, poi_info string, store_part int"
    return VersionedTable(spark, os.path.join(out_dir, "latest_positions"), T.StructType.fromDDL(schema), ["user_id"], "store_part")


def _newest_positions(rows: DataFrame) -> DataFrame:
    """Each user's newest event; of equal times the greater event id counts."""
    newest = F.max(F.struct("event_time", "event_id", "latitude", "longitude", "poi_info")).alias("_l")
    return rows.groupBy("user_id").agg(newest).select("user_id", "_l.*", F.lit(0).alias("store_part"))


def _add_positions(table: VersionedTable, batch: DataFrame, name: str) -> None:
    """Store the positions that a batch renews; a user whose stored position is newer keeps it."""
    new = _newest_positions(batch).persist()
    try:
        stored = table.current(without=name).join(new.select("user_id"), "user_id", "left_semi")
        both = _newest_positions(new.unionByName(stored))
        table.append(both, name)
    finally:
        new.unpersist()


STREAM_ROLLUPS = (*ROLLUPS, "latest_positions")


def stream_rollup(spark: SparkSession, name: str, events_source, out_dir: str, trigger: dict | None = None,
                  lateness_days: int | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep one rollup current from a stream of events.

    What each micro-batch changes is added to the table under ``out_dir``; stored rows and files are never rewritten, and
    the stream itself holds no state but its position. Late events of any age change their own bucket. With
    ``lateness_days`` old days are closed instead, see :meth:`StoredRollup.add`.
    """
    if name == "latest_positions":
        table = _positions(spark, out_dir)

        def per_batch(batch: DataFrame, epoch: int) -> None:
            _add_positions(table, batch, f"stream-{epoch}")
    else:
        rollup = StoredRollup(spark, name, os.path.join(out_dir, name))

        def per_batch(batch: DataFrame, epoch: int) -> None:
            rollup.add(spread_small(batch), f"stream-{epoch}", lateness_days)

    events = _read_stream(spark, USER_EVENTS, events_source, files_per_batch)
    return _start(events.writeStream.foreachBatch(per_batch), os.path.join(out_dir, f"_checkpoint_{name}"), trigger)


def read_rollup(spark: SparkSession, name: str, out_dir: str) -> DataFrame:
    """The rollup over all events that the stream has seen."""
    if name == "latest_positions":
        return _positions(spark, out_dir).current().select(
            "user_id", "latitude", "longitude", F.nullif("poi_info", F.lit("")).alias("message"), F.col("event_time").alias("last_time"))
    return StoredRollup(spark, name, os.path.join(out_dir, name)).current()


# Notifications -------------------------------------------------------------------------------

def new_notifications(spark: SparkSession, events_source, out_dir: str, trigger: dict | None = None,
                      remember: str | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Emit each (user, message) pair once: the first arrival, remembered across restarts.

    Every pair is remembered for good unless ``remember`` gives a time span such as ``"30 days"``. A pair is then forgotten once
    events that much newer than its own have arrived, and may be emitted again, so memory follows the span and
    not the age of the stream. Events that arrive later than the span are left out.
    """
    events = _read_stream(spark, USER_EVENTS, events_source, files_per_batch)
    sent = (events.filter(~F.col("poi_info").rlike(r"(?U)^\s*$"))
            .select("user_id", F.col("poi_info").alias("message"), "event_time"))
    pair = ["user_id", "message"]
    pairs = sent.dropDuplicates(pair) if remember is None else (
        sent.withWatermark("event_time", remember).dropDuplicatesWithinWatermark(pair))
    sink = os.path.join(out_dir, "new_notifications")
    return _start(pairs.writeStream.format("parquet").option("path", sink).outputMode("append"),
                  os.path.join(out_dir, "_checkpoint_notifications"), trigger)


# Message reuse -------------------------------------------------------------------------------

def _reuse_table(spark: SparkSession, out_dir: str, name: str, columns: T.StructType) -> VersionedTable:
    schema = T.StructType([*columns.fields, T.StructField("request_date", T.DateType())])
    return VersionedTable(spark, os.path.join(out_dir, name), schema, ["request_id"], "request_date")


def _requests_seen(spark: SparkSession, out_dir: str) -> VersionedTable:
    return _reuse_table(spark, out_dir, "message_requests", T.StructType([*MESSAGE_REQUESTS.fields, T.StructField("segment_key", T.StringType())]))


def _reuse_statuses(spark: SparkSession, out_dir: str) -> VersionedTable:
    return _reuse_table(spark, out_dir, "message_reuse", T.StructType.fromDDL(
        "request_id bigint, segment_key string, status string, generated_at timestamp"))


def stream_message_reuse(spark: SparkSession, requests_source, out_dir: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Mark requests generated or reused as they arrive, restating those that an earlier one changes.

    A message that is live at a segment's earliest new request was generated at most ``LONG_TTL_HOURS`` before, so no older
    request is read. The segment's requests from that generation on (from the new request, if there is none) are marked again,
    and statuses that differ from the stored ones are added. Out-of-order arrivals thus get the statuses of time order, and a replayed
    micro-batch changes nothing.
    """
    seen, statuses = _requests_seen(spark, out_dir), _reuse_statuses(spark, out_dir)

    def restate(batch: DataFrame, name: str) -> None:
        new = batch.dropDuplicates(["request_id"]).withColumns(
            {"segment_key": messages.segment_key(), "request_date": F.to_date("request_time")})
        seen.append(new, name)
        first = store_rows(seen.history(name).groupBy("segment_key").agg(
            F.min(F.struct(F.col("request_time").alias("t"), F.col("request_id").alias("i"))).alias("_first")), "first_requests")
        since = first.agg(F.date_sub(F.to_date(F.min("_first.t")), messages.LONG_TTL_HOURS // 24)).first()[0]
        if since is None:
            return
        recent = F.col("request_date") >= F.lit(since)
        stored = store_rows(statuses.current(without=name).filter(recent).join(first, "segment_key"), "stored_statuses")
        generation = F.struct(F.col("generated_at").alias("t"), F.col("request_id").alias("i"))
        in_force = (stored.filter((F.col("status") == "generated") & (generation < F.col("_first")))
                    .groupBy("segment_key").agg(F.max(generation).alias("_restart")))
        starts = first.join(in_force, "segment_key", "left").select("segment_key", F.coalesce("_restart", "_first").alias("_start"))
        affected = (seen.current().filter(recent).join(starts, "segment_key")
                    .filter(F.struct(F.col("request_time").alias("t"), F.col("request_id").alias("i")) >= F.col("_start")))
        marked = messages.message_reuse(affected).join(affected.select("request_id", "request_date"), "request_id")
        same = ["request_id", "status", "generated_at"]
        statuses.append(marked.join(stored.select(*same), same, "left_anti"), name)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        with temporary_tables(spark):
            restate(batch, f"stream-{epoch}")

    stream = _read_stream(spark, MESSAGE_REQUESTS, requests_source)
    return _start(stream.writeStream.foreachBatch(per_batch), os.path.join(out_dir, "_checkpoint_reuse"), trigger)


def read_message_reuse(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest status of every request that the stream has seen."""
    return _reuse_statuses(spark, out_dir).current().drop("request_date")
