"""Stored rollups equal one computation over all events, however these arrive, and change only where events do."""

import os

from pyspark.sql import functions as F

from pingwise import jobs
from pingwise.operators import nearest, rollups
from pingwise.operators.nearest import nearest_shop
from pingwise.plans.daily_visits import  replay_days
from pingwise.plans.stored_rollups import StoredRollup
from pingwise.schemas import USER_EVENTS
from pingwise.session import scratch_path, store_rows, temporary_tables
from pingwise.sources import versions
from pingwise.sources.tables import read_table
from pingwise.sources.versions import VersionedTable
from tests.compare import assert_same_rows


def test_newest_rows_count_and_batches_come_once(spark):
    schema = spark.createDataFrame([], "k int, v string, part int").schema
    table = VersionedTable(spark, scratch_path(spark, "versions"), schema, ["k"], "part")

    def rows(*values):
        return spark.createDataFrame([(k, v, k % 2) for k, v in values], schema)

    assert table.current().count() == 0
    table.append(rows((1, "a"), (2, "a")), "one")
    table.append(rows((2, "b"), (3, "b")), "two")
    table.append(rows((1, "again")), "one")
    want = [(1, "a", 1), (2, "b", 0), (3, "b", 1)]
    assert sorted(map(tuple, table.current().collect())) == want
    assert table.history().count() == 4 and table.history("two").count() == 2
    os.makedirs(os.path.join(table.path, "batch=torn", "version=9", "part=1"))  # what a stopped write leaves
    table.merge()
    table.append(rows((3, "c")), "torn")
    assert sorted(map(tuple, table.current().collect())) == want[:2] + [(3, "c", 1)]
    assert table.history().count() == 5


def test_merging_on_the_way_changes_nothing(spark, sf0001, monkeypatch):
    monkeypatch.setattr(versions, "MERGE_AFTER", 2)
    events = read_table(spark, sf0001, "user_events")
    store = StoredRollup(spark, "user_activity_daily", scratch_path(spark, "rollup"))
    for k in range(5):
        store.add(events.filter(F.pmod(F.hash("event_time", "user_id"), F.lit(5)) == k), f"part-{k}")
        store.add(events.limit(50), f"part-{k}")
    assert_same_rows(store.current().collect(), rollups.user_activity_daily(events).collect())
    assert any(p.batch.startswith(versions.MERGED) for p in store.totals.parts())


def test_closed_days_take_no_events(spark):
    """Invented events: one is three days late."""
    def event(day, user):
        return spark.createDataFrame([(user, user, 1.0, 2.0, 5.0, "Shop", "")], "event_id long, user_id long, latitude double, longitude double, "
                                     "poi_range double, poi_name string, poi_info string").withColumn(
            "event_time", F.lit(f"2027-01-0{day} 10:00:00").cast("timestamp")).select(*USER_EVENTS.names)
    open_, closing = (StoredRollup(spark, "shop_visits_hourly", scratch_path(spark, "rollup")) for _ in range(2))
    for batch, day in enumerate((2, 5, 2, 4)):
        open_.add(event(day, batch), str(batch))
        closing.add(event(day, batch), str(batch), lateness_days=2)
    assert {r["hour"].day: r["visits"] for r in open_.current().collect()} == {2: 2, 4: 1, 5: 1}
    assert {r["hour"].day: r["visits"] for r in closing.current().collect()} == {2: 1, 4: 1, 5: 1}
    closing.forget_closed(2)
    assert {r["member"] for r in closing.members.current().collect()} == {1, 3}
    assert closing.current().count() == 3


def test_prompts_are_those_of_generated_messages(spark, sf001):
    sent = jobs.ping_notifications(spark, sf001)
    prompts = jobs.notification_prompts(spark, sf001).collect()
    key = ["user_id", "event_time_us", "latitude", "longitude", "segment_key"]
    assert prompts and sorted(tuple(r[k] for k in key) for r in prompts) == sorted(map(tuple, sent.filter("source = 'generated'").select(key).collect()))
    for r in prompts:
        said = [str(r["age"]), r["profession"], r["interests"], r["shop_name"], r["category"]]
        assert all(s in r["prompt"] for s in said)
        assert any(f"{m}m" in r["prompt"] for m in (round(r["distance_m"]), int(r["distance_m"] + 0.5)))


def test_temporary_tables_go_and_others_stay(spark):
    kept = store_rows(spark.range(3), "kept")
    with temporary_tables(spark):
        gone, = store_rows(spark.range(3), "gone").inputFiles()[:1]
        assert os.path.exists(gone.removeprefix("file://"))
    assert not os.path.exists(gone.removeprefix("file://")) and kept.count() == 3


def test_queries_leave_no_block_in_memory(spark, sf0001):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    for job in (jobs.nearest_shop, jobs.message_reuse, jobs.backfill_events, jobs.merge_outcome_counts):
        job(spark, sf0001).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before


def test_daily_runs_share_one_index_of_shops(spark, sf0001, monkeypatch):
    measured, measure = [], nearest._fine_cell_size
    monkeypatch.setattr(nearest, "_fine_cell_size", lambda rows: measured.append(1) or measure(rows))
    feed = read_table(spark, sf0001, "ping_feed").filter("broker_time < '2027-01-03'")
    store = replay_days(spark, feed, read_table(spark, sf0001, "shops"), scratch_path(spark, "daily"))
    assert store.changes().select("run_date").distinct().count() == 2
    assert len(measured) == 1
