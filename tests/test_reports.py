"""Rollups, reports and telemetry on small made-up tables covering each threshold."""

import datetime as dt

from pingwise.operators import dashboards, rollups, shops, timeseries, users
from pingwise.schemas import USER_EVENTS

T0 = dt.datetime(2026, 12, 1)


def _events(spark, rows):
    # Made-up events: (event_id, seconds after T0, user, lat, lon, range, name, message).
    return spark.createDataFrame([(i, T0 + dt.timedelta(seconds=s), u, la, lo, r, n, m)
                                  for i, s, u, la, lo, r, n, m in rows], USER_EVENTS)


def test_journey_order_and_duration(spark):
    ev = _events(spark, [(3, 10, 1, 45.0, 9.0, 5.0, "B", ""), (1, 0, 1, 45.0, 9.0, 1.0, "A", ""),
                         (2, 2, 1, 45.0, 9.0, 2.0, "A", ""), (4, 5, 1, 45.0, 9.0, 0.0, "", "")])
    j = rollups.user_journeys(ev).first()
    assert j.shops_visited == ["A", "A", "B"] and j.journey_duration == 10 and j.total_distance == 8.0


def test_popularity_tiers(spark):
    rows, eid = [], 0
    for name, n in [("a", 19), ("b", 20), ("c", 100), ("d", 101)]:
        for _ in range(n):
            eid += 1
            rows.append((eid, eid, 1, 45.0, 9.0, 1.0, name, ""))
    tiers = {r.shop_id: r.tier for r in dashboards.shop_popularity(_events(spark, rows)).collect()}
    assert tiers == {"a": "low", "b": "medium", "c": "medium", "d": "high"}


def test_trend_examples(spark):
    as_of = dt.datetime(2026, 12, 15)
    rows, eid = [], 0
    for name, prev, cur in [("s", 100, 105), ("u", 100, 150), ("n", 0, 5), ("g", 5, 0)]:
        for k in range(prev):
            eid += 1
            rows.append((eid, (as_of - dt.timedelta(days=10) - T0).total_seconds() + k, 1, 45.0, 9.0, 1.0, name, ""))
        for k in range(cur):
            eid += 1
            rows.append((eid, (as_of - dt.timedelta(days=1) - T0).total_seconds() + k, 1, 45.0, 9.0, 1.0, name, ""))
    got = {r.shop_id: r for r in shops.shop_trends(_events(spark, rows), as_of).collect()}
    assert set(got) == {"s", "u", "n"}
    assert got["s"].trend_direction == "stable"
    assert (got["u"].trend_direction, got["u"].percent_change, got["u"].forecast_next_period) == ("up", 50.0, 225)
    assert (got["n"].trend_direction, got["n"].percent_change, got["n"].forecast_next_period) == ("up", None, None)


def test_heatmap_rounds_half_to_even(spark):
    ev = _events(spark, [(1, 0, 1, 45.4645, 9.0005, 1.0, "A", "")])
    r = rollups.location_heatmap_hourly(ev).first()
    assert r.lat_bucket == 45.464


def test_timeseries_bounds_and_user_zero(spark):
    ev = _events(spark, [(1, 0, 0, 45.0, 9.0, 1.0, "A", ""), (2, 3600, 0, 45.0, 9.0, 3.0, "A", "m"),
                         (3, 3600, 1, 45.0, 9.0, 5.0, "B", "")])
    end = T0 + dt.timedelta(seconds=3600)
    got = timeseries.event_timeseries(ev, "visits", "hour", T0, end, user_id=0).collect()
    assert [(r.timestamp, r.value) for r in got] == [(T0, 1.0), (end, 1.0)]
    avg = timeseries.event_timeseries(ev, "avg_distance", "day", T0, end).first()
    assert avg.value == 3.0
    msgs = timeseries.event_timeseries(ev, "messages", "month", T0, end).first()
    assert msgs.value == 1.0


def test_route_distance_crosses_midnight(spark):
    # Three points on a meridian, one of them after midnight; steps of 0.01 degrees latitude.
    rows = [(1, 86400 - 10, 1, 45.00, 9.0, 0.0, "", ""), (2, 86400 - 5, 1, 45.01, 9.0, 0.0, "", ""),
            (3, 86400 + 5, 1, 45.02, 9.0, 0.0, "", "")]
    got = users.route_distance(_events(spark, rows)).orderBy("seq").collect()
    step = 6371.0 * 0.01 * 3.141592653589793 / 180
    assert [r.seq for r in got] == [1, 2, 3]
    assert got[0].step_km == 0.0 and abs(got[2].step_km - step) < 1e-9 and abs(got[2].running_km - 2 * step) < 1e-9
