-- Records failing validation, with the first failing check.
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
    coalesce((ut IN ('BIGINT', 'UBIGINT') AND TRY_CAST(us AS HUGEINT) BETWEEN 0 AND 9223372036854775807)
      OR (ut = 'VARCHAR' AND regexp_full_match(us, '[0-9]+') AND TRY_CAST(us AS HUGEINT) <= 9223372036854775807), false) AS uid_ok,
    coalesce(lat_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND lon_t IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false) AS coords_ok,
    CASE WHEN ts_t = 'VARCHAR'
          AND regexp_full_match(ts_s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|z|[+-]\d{2}:?\d{2})?')
         THEN TRY_CAST(regexp_replace(ts_s, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END AS ts_v
  FROM f)
SELECT kafka_partition, kafka_offset, CAST(broker_time AS TIMESTAMP) AS broker_time, value,
       CASE WHEN NOT is_obj THEN 'not_json' WHEN NOT uid_ok THEN 'missing_user'
            WHEN NOT coords_ok THEN 'missing_coordinates' ELSE 'bad_time' END AS reason
FROM v
WHERE NOT (is_obj AND uid_ok AND coords_ok AND ts_v IS NOT NULL)
