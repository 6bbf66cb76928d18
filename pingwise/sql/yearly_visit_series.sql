-- Visits of 2026 by month: stored summaries before October, events from then on.
WITH stored AS (
  SELECT month, shop_id, total_visits, unique_visitors, avg_distance FROM (
    SELECT *, row_number() OVER (PARTITION BY month, shop_id ORDER BY calculated_at DESC, total_visits DESC, unique_visitors DESC,
                                                                      avg_distance DESC) AS n
    FROM stored_monthly_summary WHERE month >= DATE '2026-01-01' AND month < DATE '2026-10-01') WHERE n = 1),
recent AS (
  SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, poi_name AS shop_id, count(*) AS total_visits,
         count(DISTINCT user_id) AS unique_visitors, avg(poi_range) AS avg_distance
  FROM user_events
  WHERE poi_name <> '' AND event_time >= TIMESTAMPTZ '2026-10-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2027-01-01 00:00:00+00'
  GROUP BY 1, 2)
SELECT month, count(*) AS shops, CAST(sum(total_visits) AS BIGINT) AS visits, CAST(sum(unique_visitors) AS BIGINT) AS unique_visitors,
       sum(avg_distance * total_visits) / nullif(sum(total_visits), 0) AS avg_distance
FROM (SELECT * FROM stored UNION ALL SELECT * FROM recent) GROUP BY month ORDER BY month
