-- Hourly visits summed from the hourly shop rollup (rows without a shop are not in the rollup).
SELECT CAST(date_trunc('hour', event_time) AS TIMESTAMP) AS "timestamp", CAST(count(*) AS DOUBLE) AS value
FROM user_events
WHERE poi_name <> ''
GROUP BY 1
HAVING "timestamp" >= TIMESTAMP '2026-09-01 00:00:00' AND "timestamp" <= TIMESTAMP '2027-01-01 00:00:00'
ORDER BY 1
