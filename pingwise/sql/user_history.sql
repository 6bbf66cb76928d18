-- Per user from the daily rollup: active days, summed daily distinct shops, kilometres.
WITH d AS (SELECT user_id, CAST(event_time AS DATE) AS day, count(DISTINCT poi_name) AS unique_shops,
                  sum(poi_range) AS total_distance FROM user_events GROUP BY 1, 2)
SELECT user_id, count(DISTINCT day) AS total_days_active, CAST(sum(unique_shops) AS BIGINT) AS total_shops_visited,
       round_even(sum(total_distance) / 1000 * 100, 0) / 100 AS total_distance_km
FROM d GROUP BY 1
