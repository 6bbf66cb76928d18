-- Top 100 shop names of the last 24 hours by row count.
SELECT poi_name, CAST(count(*) AS DOUBLE) AS value, count(*) AS "count"
FROM user_events
WHERE event_time >= TIMESTAMPTZ '2026-12-31 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
GROUP BY 1 ORDER BY value DESC, poi_name LIMIT 100
