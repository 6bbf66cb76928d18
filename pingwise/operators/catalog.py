"""Shop catalogue maintenance: map-data normalisation, matching, merging and change history.

A fetch of map-data elements is normalised into shop rows, matched to the stored
catalogue by exact name and distance (at most 100 m on the ellipsoid), and
merged: unmatched rows create shops, rows whose address or category changed
update them (keeping the stored point), and the rest change nothing. Shops
absent from a fetch stay; nothing is deleted.

Feed rows are processed as if in feed order (node, way, relation, then id), but
the work is set-based: matches come from equi-joins on (name, grid cell). The only
order-dependent rule - an unmatched row is new unless an earlier new row of the
same name lies within 100 m - is applied to each group of rows that can meet, in
feed order, and to all groups in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingwise.functions.geo import WGS84_MIN_RADIUS, short_line_m, short_line_metres, unit_vector, wkt_point
from pingwise.functions.time import ts
from pingwise.operators.components import connected_components
from pingwise.operators.dashboards import global_row_number
from pingwise.session import shuffled, store_rows

MATCH_RADIUS_M = 100.0  # short-line distances are exact to well below a millimetre at this range
TIE_M = 0.001
PLACEHOLDER = "Non specificato"
TYPE_ORDER = {"node": 0, "way": 1, "relation": 2}
# Grid cell (chord units) large enough that points within the radius sit in neighbouring cells.
_CELL = MATCH_RADIUS_M / WGS84_MIN_RADIUS * 1.01
_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def osm_elements_from_json(spark, path: str) -> DataFrame:
    """Landed map-data responses (``{"elements": [...]}`` files) as element rows with ``fetched_at``.

    The fetch time is the file's modification time.
    """
    from pingwise.schemas import OSM_RESPONSE
    raw = (spark.read.schema(OSM_RESPONSE).option("multiLine", True).json(path)
           .select(F.col("_metadata.file_modification_time").alias("fetched_at"), F.explode("elements").alias("e")))
    return raw.select("fetched_at", F.col("e.type").alias("type"), F.col("e.id").alias("osm_id"),
                      F.col("e.lat").alias("lat"), F.col("e.lon").alias("lon"), F.col("e.center").alias("center"),
                      F.col("e.tags").alias("tags"))


def _tag(name: str):
    tags = F.col("tags")
    return F.when(F.map_contains_key(tags, name), F.element_at(tags, name))


def normalize_osm_shops(elements: DataFrame) -> DataFrame:
    """Shop rows from elements with a ``shop`` tag and a position.

    Nodes use their own coordinates; ways and relations use their centre. The
    address is ``addr:full``, else ``addr:street``. An absent tag becomes
    'Non specificato'; a present empty value stays ''.
    """
    is_node = F.col("type") == "node"
    lat = F.when(is_node, F.col("lat")).otherwise(F.col("center.lat"))
    lon = F.when(is_node, F.col("lon")).otherwise(F.col("center.lon"))
    has_pos = F.when(is_node, F.col("lat").isNotNull() & F.col("lon").isNotNull()).otherwise(
        F.col("center").isNotNull() & F.col("center.lat").isNotNull() & F.col("center.lon").isNotNull())
    return (elements.filter(F.coalesce(F.map_contains_key("tags", "shop"), F.lit(False)) & has_pos)
            .select("fetched_at", "type", "osm_id",
                    F.coalesce(_tag("name"), F.lit(PLACEHOLDER)).alias("name"),
                    F.coalesce(_tag("addr:full"), _tag("addr:street"), F.lit(PLACEHOLDER)).alias("address"),
                    F.coalesce(_tag("shop"), F.lit(PLACEHOLDER)).alias("category"),
                    lat.alias("lat"), lon.alias("lon")))


def _cells(df: DataFrame, lat: str, lon: str) -> DataFrame:
    x, y, z = unit_vector(lat, lon)
    return df.select("*", *[F.floor(c / F.lit(_CELL)).alias(f"_c{a}") for c, a in zip((x, y, z), "xyz")])


def _neighbours(df: DataFrame) -> DataFrame:
    """Each row once for every cell of its 3x3x3 block, to be joined by cell."""
    offsets = F.array(*[F.array(F.lit(dx), F.lit(dy), F.lit(dz)) for dx, dy, dz in _OFFSETS])
    return shuffled(df.select("*", F.explode(offsets).alias("_o"))
                    .withColumn("_cx", F.col("_cx") + F.col("_o")[0])
                    .withColumn("_cy", F.col("_cy") + F.col("_o")[1])
                    .withColumn("_cz", F.col("_cz") + F.col("_o")[2]).drop("_o"))


def _nearest_within(cand: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key: the candidate with the smallest distance (1 mm ties), then the smallest ``order``."""
    nearest = F.min("distance_m").over(Window.partitionBy(*keys))
    return (cand.withColumn("_dmin", nearest).filter(F.col("distance_m") <= F.col("_dmin") + TIE_M)
            .groupBy(*keys).agg(F.min(F.struct(*order, F.col("distance_m").alias("_d"))).alias("_m"))
            .select(*keys, *[F.col(f"_m.{o}").alias(o) for o in order], F.col("_m._d").alias("distance_m")))


def feed_order():
    return F.create_map(*[x for k, v in TYPE_ORDER.items() for x in (F.lit(k), F.lit(v))])[F.col("type")]


def match_shops(feed: DataFrame, catalogue: DataFrame, radius_m: float = MATCH_RADIUS_M) -> DataFrame:
    """Each feed row with the stored shop of the same exact name within ``radius_m``.

    The nearest wins, then the lowest ``shop_id``; ``shop_id`` and ``distance_m``
    are NULL without a match. Joins on (name, grid cell), so one very common
    name (such as the placeholder) is still spread over space.
    """
    stored = _neighbours(_cells(catalogue.filter(F.col("shop_name").isNotNull() & F.col("lat").isNotNull()
                                                 & F.col("lon").isNotNull())
                                .select("shop_id", F.col("shop_name").alias("name"),
                                        F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon")),
                                "s_lat", "s_lon"))
    probe = _cells(feed.select("fetched_at", "type", "osm_id", "name", "lat", "lon"), "lat", "lon")
    cand = (probe.join(stored, ["name", "_cx", "_cy", "_cz"])
            .withColumn("distance_m", short_line_m("lat", "lon", "s_lat", "s_lon"))
            .filter(F.col("distance_m") <= radius_m))
    best = _nearest_within(cand, ["fetched_at", "type", "osm_id"], ["shop_id"])
    return feed.join(shuffled(best), ["fetched_at", "type", "osm_id"], "left")


def duplicate_shops(shops: DataFrame, radius_m: float = MATCH_RADIUS_M) -> DataFrame:
    """Every shop with the one kept of its copies: ``shop_id, kept_shop_id, group_size``.

    Copies have equal name and address (NULL equals NULL) and lie within ``radius_m``, directly or in a
    chain; the lowest id stays. Shops at one place are taken together before places are compared.
    """
    same = ["shop_name", "address", "lat", "lon"]
    placed = shops.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    places = store_rows(_cells(placed.groupBy(*same).agg(F.min("shop_id").alias("node"), F.count(F.lit(1)).alias("n")),
                               "lat", "lon"), "places")
    around = _neighbours(places.select(*same, "node", "_cx", "_cy", "_cz"))
    p, q = places.alias("p"), around.alias("q")
    match = F.col("p.shop_name").eqNullSafe(F.col("q.shop_name")) & F.col("p.address").eqNullSafe(F.col("q.address"))
    for c in ("_cx", "_cy", "_cz"):
        match = match & (F.col(f"p.{c}") == F.col(f"q.{c}"))
    links = store_rows(p.join(q, match).filter(F.col("p.node") < F.col("q.node"))
                       .filter(short_line_m("p.lat", "p.lon", "q.lat", "q.lon") <= radius_m)
                       .select(F.col("p.node").alias("a"), F.col("q.node").alias("b")), "links")
    rooted = (places.select("node", "n").join(shuffled(connected_components(links)), "node", "left")
              .select("node", "n", F.coalesce("root", "node").alias("root")))
    sizes = rooted.groupBy("root").agg(F.sum("n").alias("group_size"))
    sized = rooted.join(shuffled(sizes), "root").select("node", "root", "group_size")
    groups = places.select(*same, "node").join(shuffled(sized), "node")
    s, g = shops.alias("s"), shuffled(groups).alias("g")
    at = F.col("s.lat").eqNullSafe(F.col("g.lat")) & F.col("s.lon").eqNullSafe(F.col("g.lon"))
    return s.join(g, F.col("s.shop_name").eqNullSafe(F.col("g.shop_name"))
                  & F.col("s.address").eqNullSafe(F.col("g.address")) & at, "left").select(
        "s.shop_id", F.coalesce("g.root", "s.shop_id").alias("kept_shop_id"),
        F.coalesce("g.group_size", F.lit(1)).cast("long").alias("group_size"))


def _grouped_by_nearness(rows: DataFrame) -> DataFrame:
    """``rows`` with their cells and ``_group``, which rows of one name within a cell's side share, directly or in a chain.

    Only occupied cells are linked, each to its neighbours, so the number of links does not depend on how many rows a cell holds.
    Groups may hold more than they must; they never part rows that can meet.
    """
    cell = F.xxhash64("name", "_cx", "_cy", "_cz")
    placed = _cells(rows, "lat", "lon").withColumn("_cell", cell)
    occupied = store_rows(placed.select("name", "_cx", "_cy", "_cz", "_cell").distinct(), "cells")
    around = _neighbours(occupied.withColumnRenamed("_cell", "a")).select("a", cell.alias("b")).filter("a < b")
    links = store_rows(around.join(shuffled(occupied.select(F.col("_cell").alias("b"))), "b", "left_semi"), "links")
    groups = connected_components(links).select(F.col("node").alias("_cell"), "root")
    return placed.join(shuffled(groups), "_cell", "left").withColumn("_group", F.coalesce("root", "_cell")).drop("root", "_cell")


def _walk_in_feed_order(batches: Iterator[pa.RecordBatch], radius_m: float) -> Iterator[pa.RecordBatch]:
    """Decide rows sorted by (group, feed order), remembering the group's new rows, which all lie more than ``radius_m`` apart."""
    group, made, count = None, {}, 0
    for batch in batches:
        rids, targets = batch.column("_rid"), []
        for g, rid, name, x, y, z, lat, lon in zip(*(batch.column(c).to_pylist() for c in _WALKED)):
            if g != group:
                group, made = g, {}
            near = [(short_line_metres(lat, lon, *at), order, other) for dx, dy, dz in (_OFFSETS if made else ())
                    for order, other, at in made.get((name, x + dx, y + dy, z + dz), ())]
            near = [n for n in near if n[0] <= radius_m]
            if near:
                closest = min(near)[0]
                targets.append(min(n[1:] for n in near if n[0] <= closest + TIE_M)[1])
            else:
                count += 1
                made.setdefault((name, x, y, z), []).append((count, rid, (lat, lon)))
                targets.append(None)
        yield pa.RecordBatch.from_arrays([rids, pa.array(targets, pa.int64())], names=["_rid", "_target"])


_WALKED = ["_group", "_rid", "name", "_cx", "_cy", "_cz", "lat", "lon"]


def _resolve_new_rows(unmatched: DataFrame, radius_m: float) -> DataFrame:
    """For rows without a stored match: ``_target`` = the earlier new row they hit, or NULL when new.

    A row is new unless an earlier new row of its name lies within the radius; else it hits the nearest one (earliest on
    ties). That depends on feed order, so each group of rows that can meet is read in that order as a sorted stream, and
    groups are spread over all tasks. A chain of any length takes one pass, and a crowded place needs no pairs of rows.
    """
    grouped = _grouped_by_nearness(unmatched.select("_rid", "_ord", "name", "lat", "lon"))
    rows = grouped.repartition("_group").sortWithinPartitions("_group", "_ord").select(*_WALKED)
    return store_rows(rows.mapInArrow(lambda batches: _walk_in_feed_order(batches, radius_m), "_rid long, _target long"), "decided")


def classify_fetch(feed: DataFrame, catalogue: DataFrame, radius_m: float = MATCH_RADIUS_M) -> DataFrame:
    """Classify one fetch's feed rows against the catalogue as 'new', 'updated' or 'unchanged'.

    Returns the feed rows with ``outcome``, ``_target_shop`` (stored shop hit),
    ``_target_row`` (earlier new row hit), ``old_*`` (the shop's values just before
    the row applied) and ``_ord`` (feed position).
    """
    rows = (feed.withColumn("_ord", F.struct(feed_order().alias("t"), F.col("osm_id").alias("i")))
            .withColumn("_rid", F.xxhash64("type", "osm_id")))
    matched = match_shops(rows, catalogue, radius_m)
    unmatched = matched.filter(F.col("shop_id").isNull())
    targets = _resolve_new_rows(unmatched, radius_m)
    rows = (matched.join(shuffled(targets.withColumnRenamed("_target", "_target_row")), "_rid", "left")
            .withColumnRenamed("shop_id", "_target_shop"))
    is_new = F.col("_target_shop").isNull() & F.col("_target_row").isNull()
    # Every row belongs to one shop: a stored one, or the new row that creates it.
    rows = rows.withColumn("_shop_key", F.when(F.col("_target_shop").isNotNull(),
                                               F.struct(F.lit(0).alias("k"), F.col("_target_shop").alias("v")))
                           .otherwise(F.struct(F.lit(1).alias("k"),
                                               F.coalesce(F.col("_target_row"), F.col("_rid")).alias("v"))))
    stored = catalogue.select(F.col("shop_id").alias("_target_shop"), F.col("shop_name").alias("_st_name"),
                              F.col("address").alias("_st_address"), F.col("category").alias("_st_category"))
    rows = rows.join(shuffled(stored), "_target_shop", "left")
    w = Window.partitionBy("_shop_key").orderBy("_ord")
    old_name = F.coalesce(F.lag("name").over(w), F.col("_st_name"))
    old_address = F.when(F.lag("_rid").over(w).isNotNull(), F.lag("address").over(w)).otherwise(F.col("_st_address"))
    old_category = F.when(F.lag("_rid").over(w).isNotNull(), F.lag("category").over(w)).otherwise(F.col("_st_category"))
    rows = (rows.withColumn("old_name", old_name).withColumn("old_address", old_address)
            .withColumn("old_category", old_category))
    changed = ~(F.col("address").eqNullSafe(F.col("old_address")) & F.col("category").eqNullSafe(F.col("old_category")))
    return rows.withColumn("outcome", F.when(is_new, "new").when(changed, "updated").otherwise("unchanged"))


def outcome_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("fetched_at", "outcome").agg(F.count(F.lit(1)).alias("rows"))


def assign_new_ids(classified: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Ids for the shops created by 'new' rows: above every id in the catalogue, in feed order."""
    top = catalogue.agg(F.coalesce(F.max("shop_id"), F.lit(0))).scalar()
    news = classified.filter(F.col("outcome") == "new").select("_rid", "_ord")
    return global_row_number(news, ["_ord"], "_n").select("_rid", (top + F.col("_n")).alias("_new_id"))


def with_shop_ids(classified: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Classified rows with ``_new_id``, the id of the shop that a row creates, and ``_owner_id``, that of the new shop it hits."""
    owners = new_ids.select(F.col("_rid").alias("_target_row"), F.col("_new_id").alias("_owner_id"))
    return classified.join(shuffled(new_ids), "_rid", "left").join(shuffled(owners), "_target_row", "left")


def change_entries_with_ids(classified: DataFrame) -> DataFrame:
    """Change-log entries from classified rows that carry ``_new_id`` (own) and ``_owner_id`` (hit row's)."""
    c = classified.filter(F.col("outcome").isin("new", "updated"))
    return c.select(
        F.coalesce(F.col("_target_shop"), F.col("_owner_id"), F.col("_new_id")).alias("shop_id"),
        F.when(F.col("outcome") == "new", "CREATE").otherwise("UPDATE").alias("change_type"),
        F.col("fetched_at").alias("change_time"),
        F.when(F.col("outcome") == "updated",
               F.struct(F.col("old_name").alias("name"), F.col("old_address").alias("address"),
                        F.col("old_category").alias("category"))).alias("old_values"),
        F.struct(F.col("name").alias("name"), F.col("address").alias("address"), F.col("category").alias("category"),
                 wkt_point("lat", "lon").alias("geom")).alias("new_values"))


def apply_fetch(catalogue: DataFrame, classified: DataFrame, new_ids: DataFrame, as_of) -> DataFrame:
    """The catalogue after one fetch: updated shops take the feed values, new shops are added.

    Rows hitting one shop apply in feed order, so a shop ends with the values of
    its last hitting row; ids, points and creation times of stored shops stay.
    """
    at = ts(as_of)
    stored_hits = (classified.filter(F.col("_target_shop").isNotNull())
                   .groupBy(F.col("_target_shop").alias("shop_id"))
                   .agg(F.max(F.struct("_ord", "name", "address", "category")).alias("_last"),
                        F.max((F.col("outcome") == "updated").cast("int")).alias("_updated"))
                   .filter(F.col("_updated") == 1))
    hit = F.col("_last").isNotNull()
    kept = (catalogue.join(shuffled(stored_hits), "shop_id", "left")
            .select("shop_id",
                    F.when(hit, F.col("_last.name")).otherwise(F.col("shop_name")).alias("shop_name"),
                    F.when(hit, F.col("_last.address")).otherwise(F.col("address")).alias("address"),
                    F.when(hit, F.col("_last.category")).otherwise(F.col("category")).alias("category"),
                    "lat", "lon", "created_at",
                    F.when(hit, at).otherwise(F.col("updated_at")).alias("updated_at")))
    later = (classified.filter(F.col("_target_row").isNotNull())
             .groupBy(F.col("_target_row").alias("_rid"))
             .agg(F.max(F.struct("_ord", "address", "category")).alias("_l")))
    later_hit = F.col("_l").isNotNull()
    created = (classified.filter(F.col("outcome") == "new").join(shuffled(new_ids), "_rid").join(shuffled(later), "_rid", "left")
               .select(F.col("_new_id").alias("shop_id"), F.col("name").alias("shop_name"),
                       F.when(later_hit, F.col("_l.address")).otherwise(F.col("address")).alias("address"),
                       F.when(later_hit, F.col("_l.category")).otherwise(F.col("category")).alias("category"),
                       "lat", "lon", at.alias("created_at"), at.alias("updated_at")))
    return kept.unionByName(created)


def daily_shop_changes(log: DataFrame) -> DataFrame:
    """Created, updated, deleted and total changes per UTC day, newest day first."""
    return (log.groupBy(F.to_date("change_time").alias("day"))
            .agg(F.count_if(F.col("change_type") == "CREATE").alias("new_shops"),
                 F.count_if(F.col("change_type") == "UPDATE").alias("updated_shops"),
                 F.count_if(F.col("change_type") == "DELETE").alias("deleted_shops"),
                 F.count(F.lit(1)).alias("total_changes"))
            .orderBy(F.desc_nulls_last("day")))


def change_anomalies(log: DataFrame, today, sigmas: float = 2.0, days: int = 30) -> DataFrame:
    """Spike or growth in daily catalogue changes over the last ``days`` days.

    Daily counts after midnight ``days`` days before ``today`` (days without
    changes omitted). Spike: yesterday above mean + ``sigmas`` sample deviations;
    otherwise growth: the busiest day above three times the mean.
    """
    day0 = F.to_date(F.lit(today))
    since = F.date_sub(day0, days).cast("timestamp")
    daily = (log.filter(F.col("change_time") > since)
             .groupBy(F.to_date("change_time").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    stats = daily.agg(F.avg("n").alias("avg_changes"), F.stddev_samp("n").alias("std_changes"),
                      F.max("n").alias("max_changes"),
                      F.max(F.when(F.col("day") == F.date_sub(day0, 1), F.col("n"))).alias("yesterday_changes"))
    spike = F.col("yesterday_changes") > F.col("avg_changes") + sigmas * F.col("std_changes")
    growth = F.col("max_changes") > 3 * F.col("avg_changes")
    reason = F.when(F.coalesce(spike, F.lit(False)), "spike").when(F.coalesce(growth, F.lit(False)), "growth")
    return stats.select(F.col("avg_changes").cast("double"), F.col("std_changes").cast("double"),
                        F.col("max_changes").cast("long"), F.col("yesterday_changes").cast("long"),
                        reason.isNotNull().alias("anomaly"), reason.alias("reason"))


def shop_history(log: DataFrame, shops: DataFrame) -> DataFrame:
    """Every shop's versions, numbered in time order, with the times from and to which each was valid.

    A creation or update begins a version, a deletion only ends one. What a shop was before its first entry is a version
    without a beginning. A shop without entries has one version, its stored values.
    """
    fields = ["name", "address", "category"]

    def version(image: str, begins, ends):
        return F.struct(begins.alias("valid_from"), ends.alias("valid_to"), *(F.col(f"{image}.{f}").alias(f) for f in fields))

    shop = Window.partitionBy("shop_id").orderBy("change_time", "id")
    entries = log.filter("shop_id is not null and change_time is not null").withColumns({
        "_until": F.lead("change_time").over(shop), "_first": F.row_number().over(shop) == 1})
    creates, deletes = F.col("change_type") == "CREATE", F.col("change_type") == "DELETE"
    at, never = F.col("change_time"), F.lit(None).cast("timestamp")
    found = F.array_compact(F.array(F.when(F.col("_first") & ~creates, version("old_values", never, at)),
                                    F.when(~deletes, version("new_values", at, F.col("_until")))))
    changed = (entries.select("shop_id", "change_time", "id", F.posexplode(found).alias("_k", "_v"))
               .withColumn("version", F.row_number().over(Window.partitionBy("shop_id").orderBy("change_time", "id", "_k")))
               .select("shop_id", "version", "_v.valid_from", "_v.valid_to", F.col("_v.name").alias("shop_name"), "_v.address", "_v.category"))
    unchanged = shops.join(entries.select("shop_id"), "shop_id", "left_anti").select(
        "shop_id", F.lit(1).alias("version"), F.col("created_at").alias("valid_from"), never.alias("valid_to"), "shop_name", "address", "category")
    return changed.unionByName(unchanged)
