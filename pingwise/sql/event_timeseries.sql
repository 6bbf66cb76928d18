-- Hourly visits between two inclusive bounds.
SELECT CAST(date_trunc('hour', event_time) AS TIMESTAMP) AS "timestamp", CAST(count(*) AS DOUBLE) AS value
FROM user_events
WHERE event_time >= TIMESTAMPTZ '2026-09-01 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
GROUP BY 1 ORDER BY 1
