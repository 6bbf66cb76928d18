"""Physical plans: no cartesian products, no Python outside the message fold, pushed-down scans."""

import pytest

from pingwise import jobs
from pingwise.operators.nearest import nearest_shop

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_shops", "shop_visits_hourly", "user_activity_report", "route_distance",
                                  "shop_trends", "kafka_message_rates", "match_shops", "user_promotions"])
def test_reports_run_on_the_jvm_without_cross_joins(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(op in plan for op in FORBIDDEN + PYTHON), name


def test_time_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.top_shops(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan
    assert "ReadSchema: struct<event_time:timestamp,poi_name:string>" in plan


def test_promotion_pages_are_cut_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.user_promotions(spark, sf001))
    assert "WindowGroupLimit" in plan
