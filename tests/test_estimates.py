"""Sketch-based distinct counts stay within 5% of the exact count (or within 1 below 20)."""

import os

import pytest

from pingwise import jobs


def _within(estimate, exact):
    return abs(estimate - exact) <= (1 if exact < 20 else 0.05 * exact)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_estimates_within_bounds(spark, scale):
    data = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = {(r.shop_id, r.hour): r for r in jobs.shop_visits_hourly(spark, data).collect()}
    approx = {(r.shop_id, r.hour): r for r in jobs.approx_shop_visits_hourly(spark, data).collect()}
    assert exact.keys() == approx.keys()
    for k, r in approx.items():
        assert r.visits == exact[k].visits and abs(r.avg_distance - exact[k].avg_distance) < 1e-9
        assert _within(r.unique_visitors, exact[k].unique_visitors)
    monthly = {(r.month, r.shop_id): r.unique_visitors for r in jobs.monthly_shop_summary(spark, data).collect()}
    for r in jobs.approx_monthly_shop_summary(spark, data).collect():
        assert _within(r.unique_visitors, monthly[(r.month, r.shop_id)])
    users = {r.timestamp: r.value for r in jobs.event_timeseries(spark, data, metric="unique_users").collect()}
    series = jobs.approx_unique_users_timeseries(spark, data).collect()
    assert [r.timestamp for r in series] == sorted(users)
    for r in series:
        assert _within(r.value, users[r.timestamp])
