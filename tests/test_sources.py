"""Landed map-data files and id-keyed shop upserts."""

import datetime as dt
import json
import os

from pingwise.session import scratch_path
from pingwise.operators import catalog
from pingwise.schemas import SHOPS
from pingwise.sources.sinks import upsert_shops


def test_map_data_response_files(spark):
    folder = scratch_path(spark, "osm-test")
    os.makedirs(folder)
    # A made-up response in the map-data service's layout: a node, a way with a centre, a relation without one.
    response = {"elements": [
        {"type": "node", "id": 1, "lat": 45.1, "lon": 9.1, "tags": {"shop": "bar", "name": "Bar Uno"}},
        {"type": "way", "id": 2, "center": {"lat": 45.2, "lon": 9.2}, "tags": {"shop": "bakery", "addr:street": "Via B"}},
        {"type": "relation", "id": 3, "tags": {"shop": "mall", "name": "Centro"}},
    ]}
    with open(os.path.join(folder, "fetch.json"), "w") as f:
        json.dump(response, f, indent=2)
    elements = catalog.osm_elements_from_json(spark, folder)
    assert elements.count() == 3
    rows = {r.osm_id: r for r in catalog.normalize_osm_shops(elements).collect()}
    assert set(rows) == {1, 2}
    assert rows[2].lat == 45.2 and rows[2].name == "Non specificato" and rows[2].address == "Via B"
    assert rows[1].fetched_at is not None


def test_upsert_overwrites_by_id_and_inserts_new(spark):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2027, 1, 1)
    current = spark.createDataFrame([(1, "A", "Via 1", "bar", 45.0, 9.0, t0, t0),
                                     (2, "B", "Via 2", "bar", 45.1, 9.1, t0, t0)], SHOPS)
    incoming = spark.createDataFrame([(2, "B2", "Via 22", "ristorante", 45.2, 9.2), (3, "C", "Via 3", "bar", 45.3, 9.3)],
                                     "shop_id long, shop_name string, address string, category string, lat double, lon double")
    out = {r.shop_id: r for r in upsert_shops(current, incoming, t1).collect()}
    assert out[1].shop_name == "A" and out[1].updated_at == t0
    assert (out[2].shop_name, out[2].lat, out[2].created_at, out[2].updated_at) == ("B2", 45.2, t0, t1)
    assert (out[3].created_at, out[3].updated_at) == (t1, t1)
    again = {r.shop_id: r for r in upsert_shops(upsert_shops(current, incoming, t1), incoming, t1).collect()}
    assert again == out


def test_proximity_boundary_and_unknown_users(spark):
    from pingwise.plans.enrichment import attach_profile, flag_proximity
    rows = spark.createDataFrame([(1, 200.0), (2, 200.0001), (3, 10.0), (4, None)], "user_id long, distance_m double")
    users = spark.createDataFrame([(1,), (2,), (4,)], "user_id long")
    got = {r.user_id: (r.in_range, r.known_user) for r in attach_profile(flag_proximity(rows), users).collect()}
    assert got == {1: (True, True), 2: (False, True), 3: (True, False), 4: (False, True)}
