-- The first page of each user's received messages, newest first.
SELECT user_id, CAST(rank AS INTEGER) AS rank, event_id, event_time, poi_name, poi_info FROM (
  SELECT user_id, event_id, CAST(event_time AS TIMESTAMP) AS event_time, poi_name, poi_info,
         row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC, poi_name COLLATE "C",
                                                       poi_info COLLATE "C") AS rank
  FROM user_events WHERE poi_info <> '') WHERE rank <= 10
