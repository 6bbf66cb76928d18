-- Versions of every shop: what each entry of the change log made it, what it was before the first, or its stored values.
WITH e AS (SELECT * FROM shops_change_log WHERE shop_id IS NOT NULL AND change_time IS NOT NULL),
v AS (
  SELECT shop_id, change_time AS t, id, 1 AS k, change_time::timestamp AS valid_from,
         (SELECT min((n.change_time, n.id)) FROM e n WHERE n.shop_id = e.shop_id AND (n.change_time, n.id) > (e.change_time, e.id))[1]::timestamp AS valid_to,
         new_values.name AS shop_name, new_values.address AS address, new_values.category AS category, change_type
  FROM e
  UNION ALL
  SELECT shop_id, change_time, id, 0, NULL, change_time::timestamp, old_values.name, old_values.address, old_values.category, 'OLD'
  FROM e WHERE change_type <> 'CREATE' AND NOT EXISTS (
    SELECT 1 FROM e p WHERE p.shop_id = e.shop_id AND (p.change_time, p.id) < (e.change_time, e.id)))
SELECT shop_id, row_number() OVER (PARTITION BY shop_id ORDER BY t, id, k)::int AS version, valid_from, valid_to, shop_name, address, category
FROM v WHERE change_type <> 'DELETE'
UNION ALL
SELECT shop_id, 1, created_at::timestamp, NULL, shop_name, address, category
FROM shops s WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.shop_id = s.shop_id)
