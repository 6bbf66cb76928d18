-- Runs of consecutive minutes in which an alert condition held for at least its duration.
WITH s AS (
  SELECT DISTINCT metric, CAST(list_sort(map_entries(labels)) AS VARCHAR) AS series, labels, ts, value
  FROM metric_samples WHERE metric IN ('node_cpu_seconds_total', 'http_requests_total', 'clickhouse_query_duration_ms_sum', 'clickhouse_query_duration_ms_count')),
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
  FROM w GROUP BY t, metric, series HAVING count(*) >= 2),
gs AS (
  SELECT DISTINCT metric, CAST(list_sort(map_entries(labels)) AS VARCHAR) AS series, labels, ts, value
  FROM metric_samples WHERE metric IN ('up', 'node_memory_MemTotal_bytes', 'node_memory_MemAvailable_bytes',
                                       'node_filesystem_size_bytes', 'node_filesystem_free_bytes', 'kafka_consumergroup_lag')),
gauges AS (
  SELECT i.t, s.metric, s.series, any_value(s.labels) AS labels, arg_max(s.value, (s.ts, s.value)) AS value
  FROM instants i JOIN gs s ON s.ts > i.t - INTERVAL 5 MINUTE AND s.ts <= i.t
  GROUP BY i.t, s.metric, s.series),
mem AS (
  SELECT t, labels['instance'] AS instance,
         max(CASE WHEN metric = 'node_memory_MemTotal_bytes' THEN value END) AS total,
         max(CASE WHEN metric = 'node_memory_MemAvailable_bytes' THEN value END) AS avail
  FROM gauges WHERE metric LIKE 'node_memory%' GROUP BY 1, 2),
disk AS (
  SELECT t, series, any_value(labels) AS labels,
         max(CASE WHEN metric = 'node_filesystem_size_bytes' THEN value END) AS size,
         max(CASE WHEN metric = 'node_filesystem_free_bytes' THEN value END) AS free
  FROM gauges WHERE metric LIKE 'node_filesystem%' AND coalesce(labels['fstype'], '') <> 'tmpfs' GROUP BY 1, 2),
cond AS (
  SELECT 'instance_down' AS alert, labels['instance'] AS subject, t, 1 AS minutes FROM gauges
  WHERE metric = 'up' AND value = 0 AND coalesce(labels['job'], '') NOT IN ('postgres', 'redis', 'clickhouse', 'kafka')
  UNION ALL
  SELECT 'high_memory', instance, t, 5 FROM mem
  WHERE total IS NOT NULL AND avail IS NOT NULL AND total > 0 AND (total - avail) / total * 100 > 90
  UNION ALL
  SELECT 'high_cpu', labels['instance'], t, 5 FROM rates
  WHERE metric = 'node_cpu_seconds_total' AND labels['mode'] = 'idle'
  GROUP BY labels['instance'], t HAVING 100 - 100 * avg(rate) > 90
  UNION ALL
  SELECT 'high_disk', concat_ws(' ', labels['instance'], labels['mountpoint']), t, 5 FROM disk
  WHERE size IS NOT NULL AND free IS NOT NULL AND size > 0 AND (size - free) / size * 100 > 85
    AND labels['mountpoint'] <> '/boot'
  UNION ALL
  SELECT 'kafka_lag', concat_ws('/', labels['group'], labels['topic'], labels['partition']), t, 5 FROM gauges
  WHERE metric = 'kafka_consumergroup_lag' AND value > 1000
  UNION ALL
  SELECT 'slow_queries', a.labels['instance'], a.t, 5 FROM rates a JOIN rates b ON a.t = b.t AND a.series = b.series
  WHERE a.metric = 'clickhouse_query_duration_ms_sum' AND b.metric = 'clickhouse_query_duration_ms_count' AND b.rate <> 0
  GROUP BY a.labels['instance'], a.t HAVING avg(a.rate / b.rate) > 1000
  UNION ALL
  SELECT 'high_error_rate', '', t, 5 FROM rates WHERE metric = 'http_requests_total' GROUP BY t
  HAVING 100 * sum(CASE WHEN labels['status'] LIKE '5%' AND length(labels['status']) = 3 THEN rate ELSE 0 END)
         / nullif(sum(rate), 0) > 5),
d AS (SELECT DISTINCT alert, subject, t, minutes FROM cond),
islands AS (
  SELECT *, epoch(t) / 60 - row_number() OVER (PARTITION BY alert, subject ORDER BY t) AS island FROM d)
SELECT alert, subject, CAST(min(t) AS TIMESTAMP) AS started, CAST(max(t) AS TIMESTAMP) AS ended
FROM islands GROUP BY alert, subject, island, minutes
HAVING epoch(max(t)) - epoch(min(t)) >= any_value(minutes) * 60
