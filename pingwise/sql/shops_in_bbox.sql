-- Shops inside the inclusive box with the number of matches.
SELECT shop_id, shop_name, category, lat, lon, count(*) OVER () AS matches
FROM shops WHERE lat BETWEEN 45.45 AND 45.48 AND lon BETWEEN 9.17 AND 9.21
