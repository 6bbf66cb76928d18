-- This week versus last week per shop name.
WITH c AS (
  SELECT poi_name AS shop_id,
         count(*) FILTER (WHERE event_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00') AS current_visits,
         count(*) FILTER (WHERE event_time < TIMESTAMPTZ '2026-12-25 00:00:00+00') AS previous_visits
  FROM user_events
  WHERE poi_name <> '' AND event_time >= TIMESTAMPTZ '2026-12-18 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
  GROUP BY 1),
ch AS (SELECT *, CASE WHEN previous_visits > 0 THEN (current_visits - previous_visits) / previous_visits::DOUBLE END AS change
       FROM c WHERE current_visits > 0)
SELECT shop_id, current_visits, previous_visits,
       CASE WHEN change IS NULL OR change > 0.05 THEN 'up' WHEN change < -0.05 THEN 'down' ELSE 'stable' END AS trend_direction,
       round_even(change * 100 * 10, 0) / 10 AS percent_change,
       CASE WHEN change IS NOT NULL THEN (current_visits * current_visits) // previous_visits END AS forecast_next_period
FROM ch
