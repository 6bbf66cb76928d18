"""Catalogue merge: ordered semantics against a sequential re-implementation, examples, idempotence."""

import datetime as dt
import math

from pyspark.sql import functions as F

from pingwise.operators import catalog
from pingwise.plans.catalog_etl import run_catalog_etl
from pingwise.schemas import OSM_ELEMENTS, SHOPS
from pingwise.sources.tables import read_table

A, FL = 6378137.0, 1 / 298.257223563
E2 = FL * (2 - FL)
ORDER = {"node": 0, "way": 1, "relation": 2}


def dist(lat1, lon1, lat2, lon2):
    phi = math.radians((lat1 + lat2) / 2)
    w = 1 - E2 * math.sin(phi) ** 2
    dl = math.radians(lon2 - lon1)
    dl = math.atan2(math.sin(dl), math.cos(dl))
    return math.hypot(A * (1 - E2) / w ** 1.5 * math.radians(lat2 - lat1), A / math.sqrt(w) * math.cos(phi) * dl)


def plan_as_run(df):
    """The plan that Spark ended with, after it had seen how large each step's rows were."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def sequential_outcomes(feed, shops):
    """One fetch merged row by row in feed order; returns outcome per (type, osm_id) and the new catalogue."""
    stored = [s for s in shops if s["shop_name"] is not None and s["lat"] is not None and s["lon"] is not None]
    current = {s["shop_id"]: (s["address"], s["category"]) for s in shops}
    created = []
    out = {}
    for r in sorted(feed, key=lambda r: (ORDER[r["type"]], r["osm_id"])):
        cands = [(dist(r["lat"], r["lon"], s["lat"], s["lon"]), s["shop_id"]) for s in stored
                 if s["shop_name"] == r["name"]]
        cands = [c for c in cands if c[0] <= 100]
        key = (r["type"], r["osm_id"])
        if cands:
            dmin = min(c[0] for c in cands)
            sid = min(c[1] for c in cands if c[0] <= dmin + 0.001)
            out[key] = "unchanged" if current[sid] == (r["address"], r["category"]) else "updated"
            current[sid] = (r["address"], r["category"])
            continue
        near = [(dist(r["lat"], r["lon"], c["lat"], c["lon"]), i) for i, c in enumerate(created) if c["name"] == r["name"]]
        near = [n for n in near if n[0] <= 100]
        if near:
            dmin = min(n[0] for n in near)
            i = min(n[1] for n in near if n[0] <= dmin + 0.001)
            out[key] = "unchanged" if created[i]["cur"] == (r["address"], r["category"]) else "updated"
            created[i]["cur"] = (r["address"], r["category"])
        else:
            out[key] = "new"
            created.append(dict(r, cur=(r["address"], r["category"])))
    return out, current


def test_merge_matches_sequential_merge(spark, sf001):
    elements = read_table(spark, sf001, "osm_elements")
    shops = read_table(spark, sf001, "shops")
    result = run_catalog_etl(spark, elements, shops)
    got = {(r.fetched_at, r.type, r.osm_id): r.outcome for r in result["classified"].collect()}
    feed = [r.asDict() for r in catalog.normalize_osm_shops(elements).collect()]
    current = [r.asDict() for r in shops.collect()]
    snapshots = {}
    for fetched_at in sorted({r["fetched_at"] for r in feed}):
        rows = [r for r in feed if r["fetched_at"] == fetched_at]
        want, values = sequential_outcomes(rows, current)
        for (t, i), outcome in want.items():
            assert got[(fetched_at, t, i)] == outcome, (fetched_at, t, i)
        snapshots[fetched_at] = want
        # Carry the catalogue forward for the next fetch: updated values, and new shops with their points.
        current = [dict(s, address=values[s["shop_id"]][0], category=values[s["shop_id"]][1]) for s in current]
        current = current + [dict(shop_id=10**12 + k, shop_name=r["name"], address=r["address"],
                                  category=r["category"], lat=r["lat"], lon=r["lon"])
                             for k, r in enumerate(rows) if want[(r["type"], r["osm_id"])] == "new"]
    counts = {(r.fetched_at, r.outcome): r.rows for r in result["outcomes"].collect()}
    assert sum(counts.values()) == len(feed)
    final = result["catalogue"]
    assert final.count() == shops.count() + sum(1 for w in snapshots.values() for o in w.values() if o == "new")
    assert final.select("shop_id").distinct().count() == final.count()


def _element(t, osm_id, lat, lon, tags, fetched):
    center = (lat, lon) if t != "node" else None
    return (fetched, t, osm_id, lat if t == "node" else None, lon if t == "node" else None, center, tags)


def test_merge_examples_and_rerun(spark):
    fetched = dt.datetime(2027, 1, 1, 5)
    created = dt.datetime(2026, 1, 1)
    shops = spark.createDataFrame([
        (1, "Bar Uno", "Via A 1", "bar", 45.0, 9.0, created, created),
        (2, "Bar Due", "Via B 2", "bar", 45.1, 9.0, created, created),
        (3, "Bar Tre", "Via C 3", "bar", 45.2, 9.0, created, created)], SHOPS)
    # Made-up map elements: 33 m away, 33 m away with a new address, 333 m away, a way, no position, no shop tag.
    elements = spark.createDataFrame([
        _element("node", 10, 45.0003, 9.0, {"shop": "bar", "name": "Bar Uno", "addr:full": "Via A 1"}, fetched),
        _element("node", 11, 45.1003, 9.0, {"shop": "bar", "name": "Bar Due", "addr:street": "Via B 9"}, fetched),
        _element("node", 12, 45.2030, 9.0, {"shop": "bar", "name": "Bar Tre", "addr:full": "Via C 3"}, fetched),
        _element("way", 13, 45.3, 9.0, {"shop": "bakery"}, fetched),
        _element("relation", 14, None, None, {"shop": "bakery", "name": "X"}, fetched),
        _element("node", 15, 45.4, 9.0, {"amenity": "cafe"}, fetched)], OSM_ELEMENTS)
    result = run_catalog_etl(spark, elements, shops)
    outcome = {r.osm_id: r.outcome for r in result["classified"].collect()}
    assert outcome == {10: "unchanged", 11: "updated", 12: "new", 13: "new"}
    cat = {r.shop_id: r for r in result["catalogue"].collect()}
    assert cat[2].address == "Via B 9" and cat[2].lat == 45.1 and cat[2].updated_at == fetched
    assert cat[1].updated_at == created
    new = [r for r in cat.values() if r.shop_id > 3]
    assert sorted(r.shop_name for r in new) == ["Bar Tre", "Non specificato"]
    changes = result["changes"].collect()
    assert sorted(c.change_type for c in changes) == ["CREATE", "CREATE", "UPDATE"]
    upd = [c for c in changes if c.change_type == "UPDATE"][0]
    assert upd.old_values.address == "Via B 2" and upd.new_values.geom == "POINT(9.0 45.1003)"
    again = run_catalog_etl(spark, elements, result["catalogue"])
    assert {r.outcome for r in again["classified"].collect()} == {"unchanged"}
    assert again["catalogue"].count() == result["catalogue"].count()


def test_normalisation_rules(spark):
    fetched = dt.datetime(2027, 1, 1, 5)
    elements = spark.createDataFrame([
        _element("node", 1, 45.0, 9.0, {"shop": "", "name": "N", "addr:full": "F", "addr:street": "S"}, fetched),
        _element("way", 2, 45.0, 9.0, {"shop": "Bakery", "addr:street": "S"}, fetched),
        (fetched, "relation", 3, None, None, None, {"shop": "x"}),
        (fetched, "node", 4, 45.0, None, None, {"shop": "x"})], OSM_ELEMENTS)
    rows = {r.osm_id: r for r in catalog.normalize_osm_shops(elements).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].name, rows[1].address, rows[1].category) == ("N", "F", "")
    assert (rows[2].name, rows[2].address, rows[2].category) == ("Non specificato", "S", "Bakery")


def test_change_anomalies_with_one_day(spark):
    log = spark.createDataFrame([(1, 1, "CREATE", dt.datetime(2026, 12, 31, 5), None, None)],
                                "id long, shop_id long, change_type string, change_time timestamp, "
                                "old_values struct<name:string,address:string,category:string>, "
                                "new_values struct<name:string,address:string,category:string,geom:string>")
    r = catalog.change_anomalies(log, "2027-01-01").first()
    assert r.std_changes is None and r.anomaly is False and r.reason is None
    empty = catalog.change_anomalies(log.filter(F.lit(False)), "2027-01-01").first()
    assert empty.avg_changes is None and empty.anomaly is False


def test_long_chains_and_crowded_places_equal_the_sequential_merge(spark):
    fetched = dt.datetime(2027, 1, 1, 5)
    # Made-up shops without a stored match: a chain of 1,000, each 60 m from the last, and 500 within one street corner.
    chain = [_element("node", 1 + i, 45.0 + i * 0.00054, 9.0, {"shop": "bar", "name": "Catena"}, fetched) for i in range(1000)]
    corner = [_element("way", 1 + i, 44.0 + (i * 37 % 500) * 5e-6, 8.0 + (i * 11 % 500) * 5e-6, {"shop": "bar", "addr:full": str(i % 3)}, fetched)
              for i in range(500)]
    elements = spark.createDataFrame(chain + corner, OSM_ELEMENTS)
    stored = spark.createDataFrame([], SHOPS)
    got = {(r.type, r.osm_id): r.outcome for r in run_catalog_etl(spark, elements, stored)["classified"].collect()}
    want, _ = sequential_outcomes([r.asDict() for r in catalog.normalize_osm_shops(elements).collect()], [])
    assert got == want
    assert sum(o == "new" for (t, _), o in got.items() if t == "node") == 500


def test_rows_repeated_for_neighbouring_cells_are_not_broadcast(spark, sf001):
    shops = catalog._cells(read_table(spark, sf001, "shops").select("shop_id", "lat", "lon"), "lat", "lon")
    joined = shops.select("_cx", "_cy", "_cz").join(catalog._neighbours(shops), ["_cx", "_cy", "_cz"])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_matches_are_not_broadcast(spark, sf001):
    feed = catalog.normalize_osm_shops(read_table(spark, sf001, "osm_elements"))
    plan = plan_as_run(catalog.match_shops(feed, read_table(spark, sf001, "shops")))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_copies_of_shops_are_not_broadcast(spark, sf001):
    plan = plan_as_run(catalog.duplicate_shops(read_table(spark, sf001, "shops")))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_outcomes_are_not_broadcast(spark, sf001):
    feed = catalog.normalize_osm_shops(read_table(spark, sf001, "osm_elements"))
    plan = plan_as_run(catalog.classify_fetch(feed, read_table(spark, sf001, "shops")))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _one_fetch(spark):
    # Made-up rows: one updates shop 1, one creates a shop and one hits that new shop.
    classified = spark.createDataFrame(
        [(1, 1, None, "updated", "A"), (2, None, None, "new", "B"), (3, None, 2, "unchanged", "B")],
        "_rid long, _target_shop long, _target_row long, outcome string, name string").selectExpr(
        "*", "_rid as _ord", "'Via' as address", "'bar' as category", "45.0D as lat", "9.0D as lon")
    return classified, spark.createDataFrame([(2, 7)], "_rid long, _new_id long")


def test_the_merged_catalogue_is_not_broadcast(spark):
    classified, ids = _one_fetch(spark)
    stored = spark.createDataFrame([(1, "A", "Alt", "bar", 45.0, 9.0, None, None)], SHOPS)
    merged = catalog.apply_fetch(stored, classified, ids, dt.datetime(2027, 1, 1))
    assert "Broadcast" not in plan_as_run(merged)
    assert {(r.shop_id, r.shop_name, r.address) for r in merged.collect()} == {(1, "A", "Via"), (7, "B", "Via")}


def test_new_shop_ids_are_not_broadcast(spark):
    rows = catalog.with_shop_ids(*_one_fetch(spark))
    assert "Broadcast" not in plan_as_run(rows)
    assert {(r._rid, r._new_id, r._owner_id) for r in rows.collect()} == {(1, None, None), (2, 7, None), (3, None, 7)}
