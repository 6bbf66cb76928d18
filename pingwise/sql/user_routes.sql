-- Track points of the last 24 hours numbered per user in time order.
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id, latitude, longitude) AS seq,
       CAST(event_time AS TIMESTAMP) AS event_time, latitude, longitude, poi_name, poi_range
FROM user_events
WHERE event_time >= TIMESTAMPTZ '2026-12-31 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
