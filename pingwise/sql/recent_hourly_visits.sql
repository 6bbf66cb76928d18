-- Hourly visit counts per name in the last 24 hours, newest hour first.
SELECT CAST(row_number() OVER (ORDER BY hour DESC, visits DESC, poi_name COLLATE "C") AS INTEGER) AS rank, poi_name, hour, visits
FROM (SELECT poi_name, CAST(date_trunc('hour', event_time) AS TIMESTAMP) AS hour, count(*) AS visits
      FROM user_events
      WHERE event_time >= TIMESTAMPTZ '2026-12-31 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
      GROUP BY 1, 2)
ORDER BY rank LIMIT 100
