-- Stays with and without a message, and how many were followed by another stay within a week.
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
  SELECT user_id, run, any_value(poi_name) AS shop_id, min(event_time) AS started, max(event_time) AS ended, bool_or(poi_info <> '') AS messaged
  FROM runs WHERE near GROUP BY user_id, run),
counted AS (
  SELECT s.*, EXISTS (SELECT 1 FROM stays r WHERE r.user_id = s.user_id AND r.shop_id = s.shop_id AND r.started::date > s.ended::date
                                               AND r.started <= s.ended + INTERVAL 7 DAY) AS back
  FROM stays s WHERE s.ended <= TIMESTAMP '2027-01-01' - INTERVAL 7 DAY)
SELECT shop_id, count(*) FILTER (WHERE messaged) AS messaged_stays, count(*) FILTER (WHERE messaged AND back) AS messaged_returns,
       count(*) FILTER (WHERE NOT messaged) AS other_stays, count(*) FILTER (WHERE NOT messaged AND back) AS other_returns
FROM counted GROUP BY shop_id
