-- Valid ping records as typed rows: JSON types checked field by field, times converted to UTC.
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
  FROM f)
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
WHERE is_obj AND uid_ok AND coords_ok AND ts_v IS NOT NULL
