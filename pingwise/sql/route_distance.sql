-- Haversine kilometres between consecutive positions per user, with a running total.
WITH o AS (
  SELECT user_id, row_number() OVER w AS seq, event_time, latitude, longitude,
         lag(latitude) OVER w AS plat, lag(longitude) OVER w AS plon
  FROM user_events WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id, latitude, longitude)),
s AS (
  SELECT *, CASE WHEN plat IS NULL THEN 0.0 ELSE
           2 * 6371.0 * atan2(sqrt(pow(sin(radians(latitude - plat) / 2), 2) + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2)),
                              sqrt(1 - (pow(sin(radians(latitude - plat) / 2), 2) + cos(radians(plat)) * cos(radians(latitude)) * pow(sin(radians(longitude - plon) / 2), 2)))) END AS step_km
  FROM o)
SELECT user_id, seq, CAST(event_time AS TIMESTAMP) AS event_time, latitude, longitude, step_km,
       sum(step_km) OVER (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_km
FROM s
