-- Event counts per hour on coordinates rounded half-to-even to three decimals.
SELECT CAST(date_trunc('hour', event_time) AS TIMESTAMP) AS hour,
       round_even(latitude * 1000, 0) / 1000 AS lat_bucket, round_even(longitude * 1000, 0) / 1000 AS lon_bucket,
       count(*) AS activity_count
FROM user_events GROUP BY 1, 2, 3
