-- Visits per shop name and a popularity tier.
SELECT poi_name AS shop_id, count(*) AS visits,
       CASE WHEN count(*) > 100 THEN 'high' WHEN count(*) >= 20 THEN 'medium' ELSE 'low' END AS tier
FROM user_events WHERE poi_name <> '' GROUP BY 1
