-- Nearest shop of every valid ping by brute force over all shops with a point (WGS84 ellipsoid:
-- mid-latitude formula up to 20 km, Lambert's formula beyond); distances within 1 mm tie to the lowest id.
WITH j AS (
  SELECT kafka_partition, kafka_offset, broker_time, value,
         CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
              THEN value END AS js
  FROM ping_feed),
f AS (
  SELECT *, js IS NOT NULL AS is_obj,
    json_type(js, '$.user_id') AS ut,
    json_extract_string(js, '$.user_id') AS us,
    json_type(js, '$.latitude') AS lat_t,
    json_type(js, '$.longitude') AS lon_t,
    json_type(js, '$.timestamp') AS ts_t,
    json_extract_string(js, '$.timestamp') AS ts_s
  FROM j),
v AS (
  SELECT *,
    (ut IN ('BIGINT', 'UBIGINT') AND TRY_CAST(us AS HUGEINT) BETWEEN 0 AND 9223372036854775807)
      OR (ut = 'VARCHAR' AND regexp_full_match(us, '[0-9]+') AND TRY_CAST(us AS HUGEINT) <= 9223372036854775807) AS uid_ok,
    lat_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND lon_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS coords_ok,
    CASE WHEN ts_t = 'VARCHAR'
          AND regexp_full_match(ts_s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|z|[+-]\d{2}:?\d{2})?')
         THEN TRY_CAST(regexp_replace(ts_s, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END AS ts_v
  FROM f),
pings AS (
SELECT kafka_partition, kafka_offset, CAST(broker_time AS TIMESTAMP) AS broker_time,
       CAST(us AS BIGINT) AS user_id,
       CAST(json_extract(js, '$.latitude') AS DOUBLE) AS latitude,
       CAST(json_extract(js, '$.longitude') AS DOUBLE) AS longitude,
       CAST(date_trunc('second', ts_v) AS TIMESTAMP) AS event_time,
       CAST(ts_v AS TIMESTAMP) AS event_time_us,
       CASE WHEN json_type(js, '$.age') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(js, '$.age') AS INTEGER) END AS age,
       CASE WHEN json_type(js, '$.profession') = 'VARCHAR' THEN json_extract_string(js, '$.profession') END AS profession,
       CASE WHEN json_type(js, '$.interests') = 'VARCHAR' THEN json_extract_string(js, '$.interests') END AS interests
FROM v
WHERE is_obj AND uid_ok AND coords_ok AND ts_v IS NOT NULL),
pairs AS (
  SELECT p.kafka_partition, p.kafka_offset, p.user_id, p.event_time, s.shop_id, s.shop_name, s.category,
         p.latitude AS la, p.longitude AS lo, s.lat, s.lon,
         atan2(sin(radians(s.lon - p.longitude)), cos(radians(s.lon - p.longitude))) AS dl,
         radians((p.latitude + s.lat) / 2) AS phi
  FROM pings p, shops s WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL),
short AS (
  SELECT *, 1 - 0.0066943799901413165 * pow(sin(phi), 2) AS w FROM pairs),
d1 AS (
  SELECT *, sqrt(pow(6378137.0 * (1 - 0.0066943799901413165) / pow(w, 1.5) * radians(lat - la), 2)
               + pow(6378137.0 / sqrt(w) * cos(phi) * dl, 2)) AS d_short,
         atan2((1 - 1 / 298.257223563) * sin(radians(la)), cos(radians(la))) AS b1,
         atan2((1 - 1 / 298.257223563) * sin(radians(lat)), cos(radians(lat))) AS b2
  FROM short),
d2 AS (
  SELECT *, 2 * asin(sqrt(least(greatest(pow(sin((b2 - b1) / 2), 2) + cos(b1) * cos(b2) * pow(sin(dl / 2), 2), 0), 1))) AS sigma
  FROM d1),
d AS (
  SELECT kafka_partition, kafka_offset, user_id, event_time, shop_id, shop_name, category,
         CASE WHEN d_short <= 20000 THEN d_short
              WHEN pow(cos(sigma / 2), 2) < 1e-12 THEN sigma * 6371000.0
              ELSE 6378137.0 * (sigma - (1 / 298.257223563) / 2 * (
                     (sigma - sin(sigma)) * pow(sin((b1 + b2) / 2), 2) * pow(cos((b2 - b1) / 2), 2) / pow(cos(sigma / 2), 2)
                   + (sigma + sin(sigma)) * pow(cos((b1 + b2) / 2), 2) * pow(sin((b2 - b1) / 2), 2) / pow(sin(sigma / 2), 2)))
         END AS distance_m
  FROM d2),
m AS (SELECT kafka_partition, kafka_offset, min(distance_m) AS dmin FROM d GROUP BY 1, 2)
SELECT d.kafka_partition, d.kafka_offset, d.user_id, d.event_time,
       arg_min(d.shop_id, d.shop_id) AS shop_id, arg_min(d.shop_name, d.shop_id) AS shop_name,
       arg_min(d.category, d.shop_id) AS category, arg_min(d.distance_m, d.shop_id) AS distance_m
FROM d JOIN m USING (kafka_partition, kafka_offset)
WHERE d.distance_m <= m.dmin + 0.001
GROUP BY d.kafka_partition, d.kafka_offset, d.user_id, d.event_time
