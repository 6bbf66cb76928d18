-- Latest metrics per shop name with this week's trend (NULL without current visits).
SELECT m.*, t.trend_direction, t.percent_change, t.forecast_next_period
FROM (
SELECT poi_name AS shop_id, count(*) AS total_visits, count(DISTINCT user_id) AS unique_visitors,
       round_even(count(*) FILTER (WHERE poi_info <> '') / count(*)::DOUBLE * 1000, 0) / 1000 AS conversion_rate,
       CAST((SELECT h FROM (SELECT hour(e2.event_time) AS h, count(*) AS n FROM user_events e2
              WHERE e2.poi_name = e.poi_name AND e2.event_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00'
                AND e2.event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00' GROUP BY 1) ORDER BY n DESC, h LIMIT 1) AS INTEGER) AS peak_hour,
       round_even(avg(poi_range) * 10, 0) / 10 AS avg_distance_m
FROM user_events e
WHERE poi_name <> '' AND event_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
GROUP BY poi_name
) m LEFT JOIN (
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
) t USING (shop_id)
