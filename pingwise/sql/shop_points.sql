-- Shops with a point.
SELECT shop_id, shop_name, category, lat, lon FROM shops WHERE lat IS NOT NULL AND lon IS NOT NULL
