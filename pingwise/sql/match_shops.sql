-- Feed rows of the latest fetch matched to stored shops of the same exact name within 100 m
-- (nearest first, then lowest id, distances within 1 mm equal).
WITH feed AS (
SELECT CAST(fetched_at AS TIMESTAMP) AS fetched_at, type, osm_id,
       coalesce(element_at(tags, 'name')[1], 'Non specificato') AS name,
       coalesce(element_at(tags, 'addr:full')[1], element_at(tags, 'addr:street')[1], 'Non specificato') AS address,
       coalesce(element_at(tags, 'shop')[1], 'Non specificato') AS category,
       CASE WHEN type = 'node' THEN lat ELSE center.lat END AS lat,
       CASE WHEN type = 'node' THEN lon ELSE center.lon END AS lon
FROM osm_elements
WHERE len(element_at(tags, 'shop')) > 0
  AND CASE WHEN type = 'node' THEN lat IS NOT NULL AND lon IS NOT NULL
           ELSE center IS NOT NULL AND center.lat IS NOT NULL AND center.lon IS NOT NULL END),
latest AS (SELECT * FROM feed WHERE fetched_at = (SELECT max(fetched_at) FROM feed)),
pairs AS (
  SELECT f.type, f.osm_id, s.shop_id,
         radians((f.lat + s.lat) / 2) AS phi,
         radians(s.lat - f.lat) AS dphi,
         atan2(sin(radians(s.lon - f.lon)), cos(radians(s.lon - f.lon))) AS dl
  FROM latest f JOIN shops s ON s.shop_name = f.name
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL),
d AS (
  SELECT type, osm_id, shop_id,
         sqrt(pow(6378137.0 * (1 - 0.0066943799901413165) / pow(1 - 0.0066943799901413165 * pow(sin(phi), 2), 1.5) * dphi, 2)
            + pow(6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(phi), 2)) * cos(phi) * dl, 2)) AS distance_m
  FROM pairs),
c AS (SELECT * FROM d WHERE distance_m <= 100),
m AS (SELECT type, osm_id, min(distance_m) AS dmin FROM c GROUP BY 1, 2),
best AS (
  SELECT c.type, c.osm_id, arg_min(c.shop_id, c.shop_id) AS shop_id, arg_min(c.distance_m, c.shop_id) AS distance_m
  FROM c JOIN m USING (type, osm_id) WHERE c.distance_m <= m.dmin + 0.001 GROUP BY 1, 2)
SELECT l.type, l.osm_id, b.shop_id, b.distance_m
FROM latest l LEFT JOIN best b USING (type, osm_id)
