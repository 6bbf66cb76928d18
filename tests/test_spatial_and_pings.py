"""Nearest-shop matching, distances and ping validation."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from pingwise.functions.geo import ellipsoid_distance_m, haversine_km, short_line_metres
from pingwise.operators import nearest
from pingwise.operators.nearest import nearest_shop
from pingwise.schemas import PING_FEED

SHOP_COLS = "shop_id long, shop_name string, category string, lat double, lon double"


def test_ellipsoid_and_sphere_distances(spark):
    df = spark.createDataFrame([(45.4642, 9.19, 45.4652, 9.19), (45.4642, 9.19, 45.4642, 9.19256)],
                               "a double, b double, c double, d double")
    rows = df.select(ellipsoid_distance_m("a", "b", "c", "d").alias("e"),
                     (haversine_km("a", "b", "c", "d") * 1000).alias("s")).collect()
    assert abs(rows[0].e - 111.141) < 0.001 and abs(rows[0].s - 111.195) < 0.001
    assert abs(rows[1].e - 200.211) < 0.001 and abs(rows[1].s - 199.647) < 0.001


def test_long_lines_stay_close_to_the_geodesic(spark):
    # Milan to Rome is 477.0 km on the WGS84 ellipsoid (within 0.5%).
    df = spark.createDataFrame([(45.4642, 9.19, 41.9028, 12.4964)], "a double, b double, c double, d double")
    d = df.select(ellipsoid_distance_m("a", "b", "c", "d").alias("e")).first().e
    assert abs(d - 477_000) / 477_000 < 0.005


def test_ties_far_points_and_no_shops(spark):
    shops = spark.createDataFrame([(5, "B", "bar", 45.4642, 9.19), (3, "A", "bar", 45.4642, 9.19),
                                   (9, "C", "bar", None, None)], SHOP_COLS)
    pings = spark.createDataFrame([(1, 45.4650, 9.19), (2, 45.64, 9.19), (3, 0.0, 0.0), (4, None, 9.0)],
                                  "id int, latitude double, longitude double")
    got = {r.id: r for r in nearest_shop(pings, shops).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].shop_id == 3 and got[2].shop_id == 3 and got[3].shop_id == 3
    assert 19_000 < got[2].distance_m < 20_000
    none = spark.createDataFrame([], SHOP_COLS)
    assert nearest_shop(pings, none).count() == 0


def test_near_ties_within_a_millimetre_go_to_the_lowest_id(spark):
    # Two shops on a meridian, 0.4 mm apart in distance from the ping.
    shops = spark.createDataFrame([(8, "near", "x", 45.0, 9.0), (2, "far", "x", 45.0 + 4e-9, 9.0)], SHOP_COLS)
    pings = spark.createDataFrame([(1, 45.001, 9.0)], "id int, latitude double, longitude double")
    assert nearest_shop(pings, shops).first().shop_id == 2


def test_crowded_places_keep_index_rows_small_and_answers_exact(spark):
    # 100,000 shops at one point, and 6,000 more within a square of 40 m.
    stack = spark.range(100_000).selectExpr("id + 10 shop_id", "'stack' shop_name", "'bar' category", "45.0D lat", "9.0D lon")
    rng = np.random.default_rng(5)
    lat, lon = 45.001 + rng.random(6000) * 4e-4, 9.001 + rng.random(6000) * 5e-4
    square = [(200_000 + i, "square", "bar", float(a), float(b)) for i, (a, b) in enumerate(zip(lat, lon))]
    shops = stack.unionByName(spark.createDataFrame(square, SHOP_COLS))
    points = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(44.9995 + rng.random(300) * 0.003, 8.9995 + rng.random(300) * 0.003))]
    got = {r.id: r for r in nearest_shop(spark.createDataFrame(points, "id int, latitude double, longitude double"), shops).collect()}
    ids, lats, lons = np.append(10, np.arange(6000) + 200_000), np.append(45.0, lat), np.append(9.0, lon)
    for i, a, b in points:
        d = np.array([short_line_metres(a, b, x, y) for x, y in zip(lats, lons)])
        assert got[i].shop_id == ids[d <= d.min() + 0.001].min()
        assert abs(got[i].distance_m - d.min()) <= 0.001


def _feed(spark, values):
    t = dt.datetime(2027, 1, 1)
    return spark.createDataFrame([(0, i, t, v) for i, v in enumerate(values)], PING_FEED)


def test_cells_shrink_where_shops_are_dense(spark):
    """Ten thousand invented shops on 200 by 200 metres."""
    shops = spark.range(10_000).select((45 + F.rand(1) * 0.0018).alias("lat"), (9 + F.rand(2) * 0.0025).alias("lon"))
    placed = nearest._with_xyz(shops, "lat", "lon", "s_").cache()
    n, size = nearest._fine_cell_size(placed)
    assert n == 10_000 and placed.select(*nearest._cells("s_", size)).distinct().count() > n / 4
    placed.unpersist()
