-- Each user's newest position, time and message.
SELECT user_id, latitude, longitude, nullif(poi_info, '') AS message, CAST(event_time AS TIMESTAMP) AS last_time FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC, latitude DESC,
                                                       longitude DESC, poi_info COLLATE "C" DESC) AS n
  FROM user_events) WHERE n = 1
