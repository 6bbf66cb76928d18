"""Exact nearest-shop join without a radius cap.

Spark has no spatial index, and a cross join of pings with shops is quadratic.
Instead every point and shop is placed on a 3-D grid over unit vectors (no
trouble at the poles or at the date line). Each grid cell holds the shops of
its 3x3x3 block of neighbours, so a point joins exactly one index row by an
equi-join on its cell. The nearest candidate is final when it is closer than
anything outside the block can be. The few points left over are retried on
two coarser grids. Points far from every shop then descend a tree of nested
cells: at each level a point keeps only cells that can still hold its nearest
shop, so it never meets all shops and the answer is exact at any distance.

Shops at one point count as one. Where a cell still holds more than ``CROWDED``
places, no index row gathers them: points nearby take the descent too, and its
smallest cells shrink until none is crowded.

Ties: distances within 1 mm count as equal and the lowest ``shop_id`` wins.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingwise.functions.geo import (SHORT_LINE_LIMIT_M, WGS84_A, WGS84_E2, WGS84_MIN_RADIUS, chord_for_metres,
                                   ellipsoid_distance_m, short_line_m, unit_vector)
from pingwise.session import store_rows

TIE_M = 0.001
# Largest radius of curvature (at the poles), a / sqrt(1 - e^2).
_MAX_RADIUS = WGS84_A / math.sqrt(1 - WGS84_E2)
# Neighbour offsets of a 3x3x3 block.
_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]
# Candidate fine-cell sides in metres; the smallest one holding enough shops per occupied cell wins. They reach down to
# a few steps, so that a point meets no more candidates where shops are dense.
_CELL_SIDES_M = [100 * 2.0 ** k for k in range(-6, 9)]
_TARGET_OCCUPANCY = 1.5
# Cell growth from one grid to the next coarser one, and the number of coarser grids.
_GROWTH = 3.0
_COARSER = 2
# Cell sides of one level that make up a side of the next, for points far from every shop.
_NESTED = 8
# Most places that a cell of an index may hold; side in metres below which cells no longer shrink.
CROWDED = 1000
_SMALLEST_M = 0.01
# Index entries (shops x 27) up to which an index is broadcast.
BROADCAST_INDEX_ENTRIES = 2_000_000


def _with_xyz(df: DataFrame, lat: str, lon: str, prefix: str) -> DataFrame:
    x, y, z = unit_vector(lat, lon)
    return df.withColumn(f"{prefix}x", x).withColumn(f"{prefix}y", y).withColumn(f"{prefix}z", z)


def _cells(prefix: str, size: float) -> list:
    return [F.floor(F.col(f"{prefix}{a}") / F.lit(size)).alias(f"_c{a}") for a in "xyz"]


def _margin(prefix: str, size: float):
    """Smallest distance (in chord units) from the point to the faces of its 3x3x3 block."""
    parts = []
    for a in "xyz":
        v = F.col(f"{prefix}{a}")
        c = F.floor(v / F.lit(size))
        parts += [v - (c - 1) * size, (c + 2) * size - v]
    return F.least(*parts)


def _accepted(best_d, margin) -> F.Column:
    # Any shop outside the block is at least WGS84_MIN_RADIUS * chord away on the ellipsoid.
    return best_d.isNotNull() & (best_d * (1 + 1e-6) + 2 * TIE_M < margin * WGS84_MIN_RADIUS)


def _explode_block(shops: DataFrame, size: float) -> DataFrame:
    """One row per (neighbouring cell, shop): the shop is a candidate for points in those cells."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                        for dx, dy, dz in _OFFSETS])
    return (shops.select("*", *_cells("s_", size))
            .select("*", F.explode(offsets).alias("_o"))
            .select((F.col("_cx") + F.col("_o.dx")).alias("_cx"),
                    (F.col("_cy") + F.col("_o.dy")).alias("_cy"),
                    (F.col("_cz") + F.col("_o.dz")).alias("_cz"),
                    "shop_id", "shop_name", "category", "s_lat", "s_lon", "s_x", "s_y", "s_z"))


def _fine_cell_size(shops: DataFrame) -> tuple[int, float]:
    """Count shops and pick the fine cell side from their density (one small aggregate)."""
    sizes = [chord_for_metres(m) for m in _CELL_SIDES_M]
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, s in enumerate(sizes):
        key = F.xxhash64(*[F.floor(F.col(f"s_{a}") / F.lit(s)) for a in "xyz"])
        aggs.append(F.approx_count_distinct(key, 0.05).alias(f"c{i}"))
    row = shops.agg(*aggs).first()
    n = row["n"]
    for i, s in enumerate(sizes):
        if n and n / max(row[f"c{i}"], 1) >= _TARGET_OCCUPANCY:
            return n, s
    return n, sizes[-1]


def _crowded_cells(shops: DataFrame, size: float) -> DataFrame:
    return shops.groupBy(*_cells("s_", size)).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > CROWDED).drop("_n")


def _array_level(points: DataFrame, shops: DataFrame, size: float, n_shops: int,
                 lat: str, lon: str) -> DataFrame:
    """Best candidate per point from the shops of its 3x3x3 block, with an acceptance flag.

    Each index row carries the array of its block's shops, so a point meets its
    candidates through one equi-join and they are ranked inside the row: first
    by the cheap chord length, then by the short-line ellipsoid distance only for
    candidates whose chord leaves them a chance to be nearest. A best candidate
    beyond the short-line range is never accepted here; the descent, which
    uses the long-line formula, settles such points. It also settles those whose
    block touches a crowded cell, which is in the index as one row without a shop.
    """
    crowded = _crowded_cells(shops, size)
    if not crowded.isEmpty():
        cell = ["_cx", "_cy", "_cz"]
        kept = shops.select("*", *_cells("s_", size)).join(crowded, cell, "left_anti").drop(*cell)
        marks = crowded.select(*(((F.col(c) + 0.5) * size).alias(f"s_{c[-1]}") for c in cell))
        shops = kept.unionByName(marks, allowMissingColumns=True)
    shop = F.struct("s_x", "s_y", "s_z", "shop_id", "shop_name", "category", "s_lat", "s_lon")
    index = (_explode_block(shops, size).groupBy("_cx", "_cy", "_cz")
             .agg(F.collect_list(F.when(F.col("shop_id").isNotNull(), shop)).alias("_cands"),
                  F.bool_or(F.col("shop_id").isNull()).alias("_crowded")))
    if n_shops * len(_OFFSETS) <= BROADCAST_INDEX_ENTRIES:
        index = F.broadcast(index)
    px, py, pz = F.col("p_x"), F.col("p_y"), F.col("p_z")
    plat, plon = F.col(lat), F.col(lon)
    chord2 = F.transform("_cands", lambda s: F.struct(
        (F.pow(s["s_x"] - px, 2) + F.pow(s["s_y"] - py, 2) + F.pow(s["s_z"] - pz, 2)).alias("c2"), s.alias("s")))
    theta_min = 2 * F.asin(F.least(F.sqrt(F.array_min(F.transform("_c2", lambda z: z["c2"]))) / 2, F.lit(1.0)))
    bound2 = F.pow((theta_min * _MAX_RADIUS + 4 * TIE_M) / WGS84_MIN_RADIUS, 2)
    scored = F.transform(F.filter("_c2", lambda z: z["c2"] <= F.col("_bound2")), lambda z: F.struct(
        short_line_m(plat, plon, z["s"]["s_lat"], z["s"]["s_lon"]).alias("d"), z["s"]["shop_id"].alias("shop_id"),
        z["s"]["shop_name"].alias("shop_name"), z["s"]["category"].alias("category")))
    best = F.array_min(F.transform(
        F.filter("_scored", lambda c: c["d"] <= F.col("_dmin") + TIE_M),
        lambda c: F.struct(c["shop_id"].alias("shop_id"), c["d"].alias("d"),
                           c["shop_name"].alias("shop_name"), c["category"].alias("category"))))
    ok = _accepted(F.col("_best.d"), _margin("p_", size)) & (F.col("_best.d") <= SHORT_LINE_LIMIT_M) & ~F.col("_crowded")
    # the two limits come out of generators, because Spark would compute a plain column anew for every candidate compared with it
    return (points.select("*", *_cells("p_", size))
            .join(index, ["_cx", "_cy", "_cz"], "left")
            .withColumns({"_c2": chord2})
            .select("*", F.explode(F.array(bound2)).alias("_bound2"))
            .withColumns({"_scored": scored})
            .select("*", F.explode(F.array(F.array_min(F.transform("_scored", lambda c: c["d"])))).alias("_dmin"))
            .withColumns({"_best": best})
            .select(*points.columns, "_best", ok.alias("_ok")))


def _slack(d):
    """More than the error of a computed distance, which grows towards the far side of the globe."""
    return F.when(d > 1e7, d * 0.01).otherwise(d * 1e-5) + 2 * TIE_M


def _descend(points: DataFrame, shops: DataFrame, size: float, lat: str, lon: str) -> DataFrame:
    """Best shop of each distinct point at any distance, as ``_best``.

    Cells nest: each side of a cell holds ``_NESTED`` sides of the next level, down to ``size``. One shop
    stands for each cell. No shop of a cell is nearer than its stand-in's distance less the cell's
    diameter, so cells beyond the nearest stand-in by more than that are left out with all they hold.
    """
    while size > chord_for_metres(_SMALLEST_M) and not _crowded_cells(shops, size).isEmpty():
        size /= _NESTED
    place = [lat, lon]
    nearest = F.min("_d").over(Window.partitionBy(*place))
    shops = shops.select("*", *_cells("s_", size))
    levels = math.ceil(math.log(1 / size, _NESTED))

    def cell(level: int, name: str) -> list:
        return [F.floor(F.col(f"_c{a}") / F.lit(float(_NESTED ** level))).alias(f"{name}{a}") for a in "xyz"]

    # at the top a coordinate of a unit vector is in cell -1, 0 or 1
    top = F.array(*(F.struct(*(F.lit(v).cast("long").alias(f"_p{a}") for a, v in zip("xyz", o))) for o in _OFFSETS))
    near = points.select(*place, F.inline(top))
    for level in reversed(range(levels)):
        side = size * _NESTED ** level
        across = 2 * math.asin(min(1.0, math.sqrt(3) * side / 2)) * _MAX_RADIUS
        cells = (shops.groupBy(*cell(level + 1, "_p"), *cell(level, "_q"))
                 .agg(F.min(F.struct("s_lat", "s_lon")).alias("_s")))
        near = (near.join(cells, ["_px", "_py", "_pz"])
                .withColumn("_d", ellipsoid_distance_m(lat, lon, "_s.s_lat", "_s.s_lon"))
                .withColumn("_dmin", nearest)
                .filter(F.col("_d") - across - _slack(F.col("_d")) <= F.col("_dmin") + _slack(F.col("_dmin")))
                .select(*place, *(F.col(f"_q{a}").alias(f"_p{a}") for a in "xyz")))
    found = (near.join(shops.withColumnsRenamed({f"_c{a}": f"_p{a}" for a in "xyz"}), ["_px", "_py", "_pz"])
             .withColumn("_d", ellipsoid_distance_m(lat, lon, "s_lat", "s_lon"))
             .withColumn("_dmin", nearest).filter(F.col("_d") <= F.col("_dmin") + TIE_M))
    return found.groupBy(*place).agg(F.min(F.struct("shop_id", F.col("_d").alias("d"), "shop_name", "category")).alias("_best"))


class Places(NamedTuple):
    """Shops made ready for :func:`nearest_shop`: one stored row per point, their number and the side of the finest grid."""
    rows: DataFrame
    count: int
    size: float


def shop_places(shops: DataFrame) -> Places:
    """Prepare a catalogue once for several calls of :func:`nearest_shop`."""
    places = (shops.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("shop_id").isNotNull())
              .groupBy(F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
              .agg(F.min(F.struct("shop_id", "shop_name", "category")).alias("_s")).select("_s.*", "s_lat", "s_lon"))
    rows = store_rows(_with_xyz(places, "s_lat", "s_lon", "s_"), "places")
    return Places(rows, *_fine_cell_size(rows))


def nearest_shop(points: DataFrame, shops: DataFrame | Places, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``shop_id, shop_name, category, distance_m`` of the nearest shop to every point.

    ``shops`` needs ``shop_id, shop_name, category, lat, lon``, or comes from :func:`shop_places`; shops without a point are
    ignored, and so are those without an id. Points with a NULL coordinate get no row, and with no shops there are no rows.
    Distances are metres on the WGS84 ellipsoid.
    """
    spark = points.sparkSession
    out_cols = points.columns
    shop_pts, n_shops, size = shops if isinstance(shops, Places) else shop_places(shops)
    if not n_shops:
        schema = T.StructType(points.schema.fields + [
            T.StructField("shop_id", T.LongType()), T.StructField("shop_name", T.StringType()),
            T.StructField("category", T.StringType()), T.StructField("distance_m", T.DoubleType())])
        return spark.createDataFrame([], schema)

    pts = _with_xyz(points.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()), lat, lon, "p_")
    fine = store_rows(_array_level(pts, shop_pts, size, n_shops, lat, lon), "nearest")
    done = fine.filter("_ok").select(*out_cols, "_best")
    rest = fine.filter(~F.col("_ok")).select(*out_cols)
    if rest.isEmpty():
        return _finish(done, out_cols)

    # Coarser levels work on the distinct leftover coordinates only.
    parallelism = spark.sparkContext.defaultParallelism
    coords = store_rows(_with_xyz(rest.select(F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).distinct(),
                                  "_lat", "_lon", "p_").repartition(parallelism), "far_points")
    found = []
    for step in range(1, _COARSER + 1):
        level = store_rows(_array_level(coords, shop_pts, size * _GROWTH ** step, n_shops, "_lat", "_lon"), "nearest")
        found.append(level.filter("_ok").select("_lat", "_lon", "_best"))
        coords = level.filter(~F.col("_ok")).drop("_best", "_ok")
        if coords.isEmpty():
            break
    else:
        found.append(_descend(coords, shop_pts, size, "_lat", "_lon"))
    resolved = found[0]
    for f in found[1:]:
        resolved = resolved.unionByName(f)
    late = (rest.join(resolved.withColumnRenamed("_lat", lat).withColumnRenamed("_lon", lon), [lat, lon])
            .select(*out_cols, "_best"))
    return _finish(done.unionByName(late), out_cols)


def _finish(df: DataFrame, out_cols: list[str]) -> DataFrame:
    return df.select(*out_cols, F.col("_best.shop_id").alias("shop_id"), F.col("_best.shop_name").alias("shop_name"),
                     F.col("_best.category").alias("category"), F.col("_best.d").alias("distance_m"))
