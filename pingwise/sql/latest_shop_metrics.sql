-- Performance figures of the last seven days per shop name, rounded for display.
SELECT poi_name AS shop_id, count(*) AS total_visits, count(DISTINCT user_id) AS unique_visitors,
       round_even(count(*) FILTER (WHERE poi_info <> '') / count(*)::DOUBLE * 1000, 0) / 1000 AS conversion_rate,
       CAST((SELECT h FROM (SELECT hour(e2.event_time) AS h, count(*) AS n FROM user_events e2
              WHERE e2.poi_name = e.poi_name AND e2.event_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00'
                AND e2.event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00' GROUP BY 1) ORDER BY n DESC, h LIMIT 1) AS INTEGER) AS peak_hour,
       round_even(avg(poi_range) * 10, 0) / 10 AS avg_distance_m
FROM user_events e
WHERE poi_name <> '' AND event_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
GROUP BY poi_name
