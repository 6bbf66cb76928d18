-- Display category from keywords in the lower-cased name; the first matching rule wins.
SELECT shop_id, shop_name,
  CASE WHEN lower(shop_name) LIKE '%ristorante%' OR lower(shop_name) LIKE '%trattoria%' OR lower(shop_name) LIKE '%pizzeria%' THEN 'ristorante'
       WHEN lower(shop_name) LIKE '%bar%' OR lower(shop_name) LIKE '%caffè%' OR lower(shop_name) LIKE '%cafe%' THEN 'bar'
       WHEN lower(shop_name) LIKE '%super%' OR lower(shop_name) LIKE '%market%' THEN 'supermercato'
       WHEN lower(shop_name) LIKE '%tech%' OR lower(shop_name) LIKE '%elettro%' THEN 'elettronica'
       WHEN lower(shop_name) LIKE '%moda%' OR lower(shop_name) LIKE '%abbiglia%' THEN 'abbigliamento'
       ELSE 'shopping' END AS name_category
FROM shops
