-- Losses, rejections, repetitions and delays of the ping feed by partition and hour.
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
r AS (
  SELECT kafka_partition, kafka_offset, CAST(broker_time AS TIMESTAMP) AS arrived, date_trunc('hour', CAST(broker_time AS TIMESTAMP)) AS hour,
         coalesce(is_obj AND uid_ok AND coords_ok AND ts_v IS NOT NULL, false) AS valid,
         CASE WHEN uid_ok THEN TRY_CAST(us AS BIGINT) END AS user_id, CAST(ts_v AS TIMESTAMP) AS sent,
         CASE WHEN coords_ok THEN CAST(json_extract(js, '$.latitude') AS DOUBLE) END AS lat,
         CASE WHEN coords_ok THEN CAST(json_extract(js, '$.longitude') AS DOUBLE) END AS lon
  FROM v),
n AS (
  SELECT *, row_number() OVER (PARTITION BY valid, user_id, sent, lat, lon ORDER BY arrived, kafka_partition, kafka_offset) > 1 AND valid AS again,
         max(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below
  FROM r),
d AS (SELECT *, CASE WHEN valid AND NOT again THEN (epoch_us(arrived) - epoch_us(sent)) / 1e6 END AS delay FROM n)
SELECT kafka_partition, hour, count(*) AS records, count(*) FILTER (WHERE NOT valid) AS rejected, count(*) FILTER (WHERE again) AS redelivered,
       coalesce(sum(kafka_offset - below - 1), 0)::bigint AS missing_offsets, quantile_disc(delay, 0.5) AS median_delay_s,
       quantile_disc(delay, 0.99) AS p99_delay_s, max(delay) AS max_delay_s
FROM d GROUP BY kafka_partition, hour
