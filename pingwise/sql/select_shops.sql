-- All shops with their coordinates.
SELECT shop_id, shop_name, category, lat, lon FROM shops
