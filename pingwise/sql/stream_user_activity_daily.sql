-- After every row has arrived, the stream's stored table equals the batch result:
-- Per user and UTC day: events, distinct shop names ('' included) and summed shop distance.
SELECT user_id, CAST(event_time AS DATE) AS day, count(*) AS total_events,
       count(DISTINCT poi_name) AS unique_shops, sum(poi_range) AS total_distance
FROM user_events GROUP BY 1, 2
