"""Jobs that combine several tables: duplicate shops, incidents, notifications and ranges of the activity report."""

import datetime as dt
import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingwise import jobs
from pingwise.functions.geo import ellipsoid_distance_m
from pingwise.operators.catalog import duplicate_shops
from pingwise.operators.nearest import nearest_shop
from pingwise.schemas import SHOPS
from pingwise.sources.tables import read_table

SHOP_COLS = "shop_id long, shop_name string, category string, lat double, lon double"


def test_shops_far_from_every_point_are_found_exactly(spark):
    rng = np.random.default_rng(5)
    shops = [(i, "S", "bar", float(45 + rng.normal() * 0.5), float(9 + rng.normal() * 0.5)) for i in range(400)]
    shops += [(1000 + i, "T", "bar", float(-33 + rng.normal() * 0.2), float(151 + rng.normal() * 0.2)) for i in range(50)]
    points = [(i, float(rng.uniform(-89, 89)), float(rng.uniform(-180, 180))) for i in range(200)]
    points += [(500 + i, float(45 + rng.normal() * 4), float(9 + rng.normal() * 4)) for i in range(200)]
    s = spark.createDataFrame(shops, SHOP_COLS)
    p = spark.createDataFrame(points, "id int, latitude double, longitude double")
    every = p.join(s.select("shop_id", "lat", "lon")).withColumn("d", ellipsoid_distance_m("latitude", "longitude", "lat", "lon"))
    want = {r.id: r.d for r in every.groupBy("id").agg(F.min("d").alias("d")).collect()}
    got = {r.id: r.distance_m for r in nearest_shop(p, s).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[i] - want[i]) for i in want) < 0.002


def _groups_by_hand(shops, distance):
    root = {r.shop_id: r.shop_id for r in shops}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations([r for r in shops if r.lat is not None and r.lon is not None], 2):
        if (a.shop_name, a.address) == (b.shop_name, b.address) and distance(a, b) <= 100:
            low, high = sorted((find(a.shop_id), find(b.shop_id)))
            root[high] = low
    return {i: find(i) for i in root}


def _metres(a, b):
    """Short distances at these latitudes, from the radii of curvature."""
    e2 = 1 - (1 - 1 / 298.257223563) ** 2
    phi = np.radians((a.lat + b.lat) / 2)
    w = 1 - e2 * np.sin(phi) ** 2
    return np.hypot(6378137 * (1 - e2) / w ** 1.5 * np.radians(a.lat - b.lat),
                    6378137 / np.sqrt(w) * np.cos(phi) * np.radians(a.lon - b.lon))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_shops_match_pairwise_merging(spark, folder):
    shops = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "shops")
    got = duplicate_shops(shops).collect()
    assert {r.shop_id: r.kept_shop_id for r in got} == _groups_by_hand(shops.collect(), _metres)
    assert len(got) == shops.count()


def test_chains_of_copies_keep_the_lowest_id(spark):
    # Shops made up for the test: a chain in steps of about 89 m, with and without texts.
    rows = [(9 - i, name, name, None, 45 + i * 0.0008, 9.0, None, None) for i in range(6) for name in ("A",)]
    rows += [(20 + i, None, None, "bar", 45.0, 9.0 + i * 0.001, None, None) for i in range(3)] + [(30, "A", "A", None, None, 9.0, None, None)]
    shops = spark.createDataFrame(rows, SHOPS)
    got = {r.shop_id: (r.kept_shop_id, r.group_size) for r in duplicate_shops(shops).collect()}
    assert got == {**{i: (4, 6) for i in range(4, 10)}, **{i: (20, 3) for i in range(20, 23)}, 30: (30, 1)}
    kept = shops.join(spark.createDataFrame([(k,) for k in {v[0] for v in got.values()}], "shop_id long"), "shop_id")
    assert {r.group_size for r in duplicate_shops(kept.select(shops.columns)).collect()} == {1}


def test_activity_report_for_a_range_changes_only_the_history(spark, sf0001):
    history = ["total_days_active", "total_shops_visited", "total_distance_km"]
    whole, part = jobs.user_activity_report(spark, sf0001), jobs.user_activity_report_range(spark, sf0001)
    assert sorted(map(str, whole.drop(*history).collect())) == sorted(map(str, part.drop(*history).collect()))
    want = {r.user_id: tuple(r)[1:] for r in jobs.user_history(spark, sf0001, "2026-12-01", "2026-12-07").collect()}
    assert {r.user_id: tuple(r)[1:] for r in part.select("user_id", *history).collect()} == {
        r.user_id: want.get(r.user_id, (0, 0, 0.0)) for r in whole.collect()}


def test_notifications_cover_events_near_shops_of_known_users(spark, sf0001):
    got = jobs.ping_notifications(spark, sf0001).toPandas()
    near = jobs.nearest_shop(spark, sf0001).filter("distance_m <= 200").join(
        read_table(spark, sf0001, "app_users").select("user_id"), "user_id", "left_semi")
    assert set(zip(got.user_id, got.shop_id)) == {(r.user_id, r.shop_id) for r in near.collect()}
    assert not got.duplicated(["user_id", "event_time_us", "latitude", "longitude"]).any()
    assert (got.message != "").all() and (got.generated_at <= got.event_time_us).all()
    assert (got[got.source == "generated"].generated_at == got[got.source == "generated"].event_time_us).all()


def test_stand_in_generator_repeats_the_request(spark, sf0001):
    requests = {r.request_id: r for r in read_table(spark, sf0001, "message_requests").collect()}
    for r in jobs.message_service_generator(spark, sf0001).filter("source = 'generated'").collect():
        q = requests[r.request_id]
        if q.poi.description:
            assert r.message == " | ".join([str(q.profile.age), q.profile.profession, q.profile.interests, q.poi.name, q.poi.category,
                                            q.poi.description]).strip()
        else:
            assert r.message.endswith(": " + q.poi.name)
