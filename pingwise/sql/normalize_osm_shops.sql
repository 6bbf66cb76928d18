-- Shop rows of map-data elements with a shop tag and a position.
SELECT CAST(fetched_at AS TIMESTAMP) AS fetched_at, type, osm_id,
       coalesce(element_at(tags, 'name')[1], 'Non specificato') AS name,
       coalesce(element_at(tags, 'addr:full')[1], element_at(tags, 'addr:street')[1], 'Non specificato') AS address,
       coalesce(element_at(tags, 'shop')[1], 'Non specificato') AS category,
       CASE WHEN type = 'node' THEN lat ELSE center.lat END AS lat,
       CASE WHEN type = 'node' THEN lon ELSE center.lon END AS lon
FROM osm_elements
WHERE len(element_at(tags, 'shop')) > 0
  AND CASE WHEN type = 'node' THEN lat IS NOT NULL AND lon IS NOT NULL
           ELSE center IS NOT NULL AND center.lat IS NOT NULL AND center.lon IS NOT NULL END
