-- Unbroken stays near each shop: number, visitors, length, and stays with a message.
WITH e AS (SELECT DISTINCT * FROM user_events),
o AS (
  SELECT *, poi_name <> '' AND poi_range <= 200 AS near,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time, event_id, latitude, longitude, poi_name COLLATE "C",
                                                          poi_range, poi_info COLLATE "C") AS n FROM e),
linked AS (
  SELECT b.*, coalesce(b.near AND a.near AND a.poi_name = b.poi_name AND b.event_time - a.event_time <= INTERVAL 10 MINUTE, false) AS goes_on
  FROM o b LEFT JOIN o a ON a.user_id = b.user_id AND a.n = b.n - 1),
runs AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY n) AS run FROM linked),
stays AS (
  SELECT user_id, any_value(poi_name) AS shop_id, (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS seconds,
         bool_or(poi_info <> '') AS messaged
  FROM runs WHERE near GROUP BY user_id, run)
SELECT shop_id, count(*) AS stays, count(DISTINCT user_id) AS visitors, avg(seconds) AS avg_dwell_s, max(seconds) AS max_dwell_s,
       count(*) FILTER (WHERE messaged) AS messaged_stays
FROM stays GROUP BY shop_id
