-- Per user over the last 24 hours.
SELECT user_id,
       arg_max(latitude, (epoch_us(event_time), event_id, latitude, longitude)) AS last_lat,
       arg_max(longitude, (epoch_us(event_time), event_id, latitude, longitude)) AS last_lon,
       list_sort(list(DISTINCT poi_name)) AS recent_shops, count(*) AS events,
       count(DISTINCT date_trunc('minute', event_time)) AS active_minutes,
       count(*) FILTER (WHERE poi_info <> '') AS messages_received
FROM user_events
WHERE event_time >= TIMESTAMPTZ '2026-12-31 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
GROUP BY user_id
