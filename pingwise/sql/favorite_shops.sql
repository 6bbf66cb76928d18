-- Each user's five most frequent nearest shops.
SELECT user_id, CAST(rank AS INTEGER) AS rank, name, visits FROM (
  SELECT user_id, poi_name AS name, count(*) AS visits,
         row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, poi_name COLLATE "C") AS rank
  FROM user_events WHERE poi_name <> '' GROUP BY 1, 2) WHERE rank <= 5
