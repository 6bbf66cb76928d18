-- The 50 largest monthly summaries since three months before the reporting day.
WITH m AS (
  SELECT CAST(date_trunc('month', event_time) AS DATE) AS month, poi_name AS shop_id, count(*) AS total_visits,
         count(DISTINCT user_id) AS unique_visitors
  FROM user_events WHERE poi_name <> '' GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY total_visits DESC, shop_id COLLATE "C", month) AS INTEGER) AS rank,
       shop_id, month, total_visits, unique_visitors
FROM m WHERE month >= DATE '2026-10-01' ORDER BY rank LIMIT 50
