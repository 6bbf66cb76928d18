-- Cache hit ratio across instances, every minute.
WITH s AS (
  SELECT DISTINCT metric, CAST(list_sort(map_entries(labels)) AS VARCHAR) AS series, labels, ts, value
  FROM metric_samples WHERE metric IN ('redis_keyspace_hits_total', 'redis_keyspace_misses_total')),
bounds AS (SELECT date_trunc('minute', min(ts)) + CASE WHEN date_trunc('minute', min(ts)) = min(ts) THEN INTERVAL 0 MINUTE ELSE INTERVAL 1 MINUTE END AS t0,
                  date_trunc('minute', max(ts)) AS t1 FROM metric_samples),
instants AS (SELECT unnest(generate_series(t0, t1, INTERVAL 1 MINUTE)) AS t FROM bounds),
w AS (
  SELECT i.t, s.metric, s.series, s.labels, s.ts, s.value,
         lag(s.value) OVER (PARTITION BY i.t, s.metric, s.series ORDER BY s.ts, s.value) AS pv
  FROM instants i JOIN s ON s.ts > i.t - INTERVAL 5 MINUTE AND s.ts <= i.t),
rates AS (
  SELECT t, metric, series, any_value(labels) AS labels,
         (arg_max(value, (ts, value)) - arg_min(value, (ts, value))
           + sum(CASE WHEN pv IS NOT NULL AND value < pv THEN pv ELSE 0 END))
           / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS rate
  FROM w GROUP BY t, metric, series HAVING count(*) >= 2)
SELECT CAST(t AS TIMESTAMP) AS t,
       sum(CASE WHEN metric = 'redis_keyspace_hits_total' THEN rate ELSE 0 END) / nullif(sum(rate), 0) AS ratio
FROM rates GROUP BY 1
