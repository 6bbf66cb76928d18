"""Non-default parameters of the report jobs against DuckDB statements written here."""

import pytest

from pingwise import jobs
from tests.compare import assert_same_rows, duck

RANGE = ("event_time >= TIMESTAMPTZ '2026-09-01 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00'")

CASES = [
    ("event_timeseries", dict(metric="unique_users", granularity="day"),
     f"SELECT CAST(date_trunc('day', event_time) AS TIMESTAMP), CAST(count(DISTINCT user_id) AS DOUBLE) "
     f"FROM user_events WHERE {RANGE} GROUP BY 1"),
    ("event_timeseries", dict(metric="avg_distance", granularity="month"),
     f"SELECT CAST(date_trunc('month', event_time) AS TIMESTAMP), avg(poi_range) FROM user_events WHERE {RANGE} GROUP BY 1"),
    ("event_timeseries", dict(metric="messages", granularity="minute", user_id=0),
     f"SELECT CAST(date_trunc('minute', event_time) AS TIMESTAMP), CAST(count(*) FILTER (WHERE poi_info <> '') AS DOUBLE) "
     f"FROM user_events WHERE {RANGE} AND user_id = 0 GROUP BY 1"),
    ("event_timeseries", dict(shop=""),
     f"SELECT CAST(date_trunc('hour', event_time) AS TIMESTAMP), CAST(count(*) AS DOUBLE) "
     f"FROM user_events WHERE {RANGE} AND poi_name = '' GROUP BY 1"),
    ("rollup_timeseries", dict(granularity="day", metric="total_distance"),
     "SELECT CAST(CAST(event_time AS DATE) AS TIMESTAMP) AS t, sum(poi_range) FROM user_events GROUP BY 1 "
     "HAVING t >= TIMESTAMP '2026-09-01' AND t <= TIMESTAMP '2027-01-01'"),
    ("rollup_timeseries", dict(granularity="day", metric="unique_shops"),
     "SELECT t, CAST(sum(n) AS DOUBLE) FROM (SELECT user_id, CAST(CAST(event_time AS DATE) AS TIMESTAMP) AS t, "
     "count(DISTINCT poi_name) AS n FROM user_events GROUP BY 1, 2) "
     "WHERE t >= TIMESTAMP '2026-09-01' AND t <= TIMESTAMP '2027-01-01' GROUP BY t"),
    ("rollup_timeseries", dict(granularity="month", metric="avg_distance"),
     "SELECT CAST(date_trunc('month', event_time) AS TIMESTAMP) AS t, avg(poi_range) FROM user_events "
     "WHERE poi_name <> '' GROUP BY 1 HAVING t >= TIMESTAMP '2026-09-01' AND t <= TIMESTAMP '2027-01-01'"),
    ("aggregate_by_dimensions", dict(dimensions=["user_id", "poi_name"], metric="avg_distance"),
     "SELECT user_id, poi_name, avg(poi_range) AS v, count(*) FROM user_events "
     "WHERE event_time >= TIMESTAMPTZ '2026-12-31 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00' "
     "GROUP BY 1, 2 ORDER BY v DESC, user_id, poi_name LIMIT 100"),
    ("aggregate_by_dimensions", dict(dimensions=["poi_name"], metric="unique_users"),
     "SELECT poi_name, CAST(count(DISTINCT user_id) AS DOUBLE) AS v, count(*) FROM user_events "
     "WHERE event_time >= TIMESTAMPTZ '2026-12-31 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00' "
     "GROUP BY 1 ORDER BY v DESC, poi_name LIMIT 100"),
    ("user_stats", dict(period="month"),
     "SELECT user_id, count(*), count(DISTINCT CAST(event_time AS DATE)), count(DISTINCT poi_name), "
     "count(*) FILTER (WHERE poi_info <> '') FROM user_events "
     "WHERE event_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00' "
     "GROUP BY 1"),
    ("user_promotions", dict(limit=3, offset=2),
     "SELECT user_id, rank, event_id, event_time, poi_name, poi_info FROM ("
     "SELECT user_id, event_id, CAST(event_time AS TIMESTAMP) AS event_time, poi_name, poi_info, CAST(row_number() OVER ("
     "PARTITION BY user_id ORDER BY event_time DESC, event_id DESC, poi_name, poi_info) AS INTEGER) AS rank "
     "FROM user_events WHERE poi_info <> '') WHERE rank > 2 AND rank <= 5"),
    ("top_shops", dict(k=3, names=["Caffè Lunara", "Cafe Quarani", ""]),
     "SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, poi_name) AS INTEGER) AS r, poi_name, count(*) "
     "FROM user_events WHERE event_time >= TIMESTAMPTZ '2026-12-31 00:00:00+00' "
     "AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00' AND poi_name IN ('Caffè Lunara', 'Cafe Quarani', '') "
     "GROUP BY poi_name ORDER BY r LIMIT 3"),
    ("user_history", dict(start="2026-11-01", end="2026-11-30"),
     "SELECT user_id, count(DISTINCT day), CAST(sum(n) AS BIGINT), round_even(sum(dist) / 1000 * 100, 0) / 100 FROM ("
     "SELECT user_id, CAST(event_time AS DATE) AS day, count(DISTINCT poi_name) AS n, sum(poi_range) AS dist "
     "FROM user_events GROUP BY 1, 2) WHERE day BETWEEN DATE '2026-11-01' AND DATE '2026-11-30' GROUP BY 1"),
]


@pytest.mark.parametrize("name,params,sql", CASES, ids=[f"{c[0]}-{i}" for i, c in enumerate(CASES)])
def test_parameter_variants(spark, sf001, name, params, sql):
    got = getattr(jobs, name)(spark, sf001, **params).collect()
    assert_same_rows(got, duck(sf001).execute(sql).fetchall())


def test_unknown_parameters_are_rejected(spark, sf001):
    with pytest.raises(ValueError):
        jobs.rollup_timeseries(spark, sf001, granularity="minute")
    with pytest.raises(ValueError):
        jobs.aggregate_by_dimensions(spark, sf001, dimensions=["latitude"])
    with pytest.raises(ValueError):
        jobs.event_timeseries(spark, sf001, metric="revenue")
