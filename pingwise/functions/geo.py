"""Distances on the WGS84 ellipsoid and on a sphere, as native Spark expressions.

Short lines (the common case: a ping and a nearby shop) use the mid-latitude
ellipsoid formula ``hypot(M * dphi, N * cos(phi) * dlambda)``, whose error
against a full geodesic is below 0.1 mm at 2 km and about 1 cm at 20 km.
Longer lines use Lambert's formula on reduced latitudes, which stays within a
few metres over thousands of kilometres.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)
# The smallest radius of curvature of the ellipsoid (meridian at the equator), a(1 - e^2).
WGS84_MIN_RADIUS = WGS84_A * (1 - WGS84_E2)
# Sphere radius used for travelled distances along a route.
EARTH_RADIUS_KM = 6371.0
# Switch from the short-line formula to Lambert's formula beyond this length.
SHORT_LINE_LIMIT_M = 20000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wrapped_dlon(lon1: Column, lon2: Column) -> Column:
    """Longitude difference in radians, wrapped into [-pi, pi]."""
    d = F.radians(lon2 - lon1)
    return F.atan2(F.sin(d), F.cos(d))


def short_line_m(lat1, lon1, lat2, lon2) -> Column:
    """Ellipsoid distance in metres for short lines (mid-latitude formula)."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    phi_m = F.radians((lat1 + lat2) / 2)
    w = 1 - WGS84_E2 * F.pow(F.sin(phi_m), 2)
    m_radius = (WGS84_A * (1 - WGS84_E2)) / F.pow(w, 1.5)
    n_radius = WGS84_A / F.sqrt(w)
    dphi = F.radians(lat2 - lat1)
    return F.hypot(m_radius * dphi, n_radius * F.cos(phi_m) * _wrapped_dlon(lon1, lon2))


def short_line_metres(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """:func:`short_line_m` of plain numbers, for rows that a task reads in order."""
    phi_m = math.radians((lat1 + lat2) / 2)
    w = 1 - WGS84_E2 * math.sin(phi_m) ** 2
    dlon = math.remainder(math.radians(lon2 - lon1), math.tau)
    return math.hypot(WGS84_MIN_RADIUS / w ** 1.5 * math.radians(lat2 - lat1), WGS84_A / math.sqrt(w) * math.cos(phi_m) * dlon)


def lambert_m(lat1, lon1, lat2, lon2) -> Column:
    """Lambert's long-line ellipsoid distance in metres."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    b1 = F.atan2((1 - WGS84_F) * F.sin(F.radians(lat1)), F.cos(F.radians(lat1)))
    b2 = F.atan2((1 - WGS84_F) * F.sin(F.radians(lat2)), F.cos(F.radians(lat2)))
    dl = _wrapped_dlon(lon1, lon2)
    hav = F.pow(F.sin((b2 - b1) / 2), 2) + F.cos(b1) * F.cos(b2) * F.pow(F.sin(dl / 2), 2)
    sigma = 2 * F.asin(F.sqrt(F.least(F.greatest(hav, F.lit(0.0)), F.lit(1.0))))
    p = (b1 + b2) / 2
    q = (b2 - b1) / 2
    cos_half = F.pow(F.cos(sigma / 2), 2)
    sin_half = F.pow(F.sin(sigma / 2), 2)
    x = (sigma - F.sin(sigma)) * F.pow(F.sin(p), 2) * F.pow(F.cos(q), 2) / cos_half
    y = (sigma + F.sin(sigma)) * F.pow(F.cos(p), 2) * F.pow(F.sin(q), 2) / sin_half
    lambert = WGS84_A * (sigma - WGS84_F / 2 * (x + y))
    # Near-antipodal lines make the correction singular; fall back to the mean-radius sphere.
    return F.when(cos_half < 1e-12, sigma * EARTH_RADIUS_KM * 1000).otherwise(lambert)


def ellipsoid_distance_m(lat1, lon1, lat2, lon2) -> Column:
    """WGS84 ellipsoid distance in metres between two points in degrees."""
    short = short_line_m(lat1, lon1, lat2, lon2)
    return F.when(short <= SHORT_LINE_LIMIT_M, short).otherwise(lambert_m(lat1, lon1, lat2, lon2))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in kilometres on a sphere of radius 6371 km."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """Unit vector of the geodetic normal at (lat, lon), for grid indexing in 3-D."""
    lat, lon = _col(lat), _col(lon)
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def chord_for_metres(metres: float) -> float:
    """Chord length on the unit sphere that is certainly shorter than ``metres`` on the ellipsoid."""
    return 2 * math.sin(min(metres / WGS84_MIN_RADIUS, math.pi) / 2)


def wkt_point(lat, lon) -> Column:
    """``POINT(lon lat)``, each number as the shortest text that reads back as the same double."""
    return F.concat(F.lit("POINT("), shortest_double_text(lon), F.lit(" "), shortest_double_text(lat), F.lit(")"))


def shortest_double_text(c) -> Column:
    """Shortest round-trip decimal of a double with at least one fractional digit, never exponent form."""
    c = _col(c)
    # Spark's double-to-string is the shortest round-trip form, with an exponent outside 1e-3..1e7.
    text = c.cast("string")
    plain = F.regexp_replace(F.format_number(c.cast("decimal(38,18)"), 18), ",", "")
    plain = F.regexp_replace(F.regexp_replace(plain, "0+$", ""), r"\.$", ".0")
    return F.when(text.rlike("[eE]"), plain).otherwise(text)
