-- Per user over the last day.
SELECT user_id, count(*) AS total_events, count(DISTINCT CAST(event_time AS DATE)) AS active_days,
       count(DISTINCT poi_name) AS unique_shops, count(*) FILTER (WHERE poi_info <> '') AS notifications
FROM user_events
WHERE event_time >= TIMESTAMPTZ '2026-12-31 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
GROUP BY 1
