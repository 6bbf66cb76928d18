-- The ten names with the most events in the last 24 hours.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, poi_name COLLATE "C") AS INTEGER) AS rank, poi_name,
       count(*) AS total_visits
FROM user_events
WHERE event_time >= TIMESTAMPTZ '2026-12-31 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
GROUP BY poi_name ORDER BY rank LIMIT 10
