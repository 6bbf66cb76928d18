-- Hourly visits, exact distinct visitors and mean shop distance per non-empty shop name.
SELECT poi_name AS shop_id, CAST(date_trunc('hour', event_time) AS TIMESTAMP) AS hour,
       count(*) AS visits, count(DISTINCT user_id) AS unique_visitors, avg(poi_range) AS avg_distance
FROM user_events WHERE poi_name <> '' GROUP BY 1, 2
