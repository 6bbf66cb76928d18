-- One activity record per user: last-day activity, history, favourite shops and busiest hour.
WITH users AS (SELECT DISTINCT user_id FROM user_events),
recent AS (
  SELECT user_id,
         arg_max(latitude, (epoch_us(event_time), event_id, latitude, longitude)) AS last_lat,
         arg_max(longitude, (epoch_us(event_time), event_id, latitude, longitude)) AS last_lon,
         list_sort(list(DISTINCT poi_name)) AS recent_shops,
         count(DISTINCT date_trunc('minute', event_time)) AS active_minutes,
         count(*) FILTER (WHERE poi_info <> '') AS messages_received
  FROM user_events
  WHERE event_time >= TIMESTAMPTZ '2026-12-31 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
  GROUP BY 1),
daily AS (SELECT user_id, CAST(event_time AS DATE) AS day, count(DISTINCT poi_name) AS unique_shops,
                 sum(poi_range) AS total_distance FROM user_events GROUP BY 1, 2),
history AS (
  SELECT user_id, count(DISTINCT day) AS total_days_active, CAST(sum(unique_shops) AS BIGINT) AS total_shops_visited,
         round_even(sum(total_distance) / 1000 * 100, 0) / 100 AS total_distance_km
  FROM daily GROUP BY 1),
ranked AS (
  SELECT user_id, poi_name AS name, count(*) AS visits,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, poi_name COLLATE "C") AS rank
  FROM user_events WHERE poi_name <> '' GROUP BY 1, 2),
favs AS (
  SELECT user_id, list(struct_pack(name := name, visits := visits) ORDER BY rank) AS favorite_shops
  FROM ranked WHERE rank <= 5 GROUP BY 1),
hours AS (SELECT user_id, hour(event_time) AS h, count(*) AS n FROM user_events GROUP BY 1, 2),
peak AS (SELECT user_id, arg_min(h, (-n, h)) AS peak_activity_hour FROM hours GROUP BY 1)
SELECT u.user_id, r.last_lat, r.last_lon, coalesce(r.recent_shops, []) AS recent_shops,
       coalesce(r.active_minutes, 0) AS active_minutes, coalesce(r.messages_received, 0) AS messages_received,
       coalesce(h.total_days_active, 0) AS total_days_active, coalesce(h.total_shops_visited, 0) AS total_shops_visited,
       coalesce(h.total_distance_km, 0.0) AS total_distance_km, coalesce(f.favorite_shops, []) AS favorite_shops,
       CAST(p.peak_activity_hour AS INTEGER) AS peak_activity_hour
FROM users u LEFT JOIN recent r USING (user_id) LEFT JOIN history h USING (user_id)
LEFT JOIN favs f USING (user_id) LEFT JOIN peak p USING (user_id)
