-- Processor, memory, root disk and cache hit percentages per instance, every minute.
WITH both_tables AS (SELECT ts, metric, labels, value FROM metric_samples UNION ALL SELECT ts, metric, labels, value FROM host_samples),
s AS (SELECT DISTINCT metric, CAST(list_sort(map_entries(labels)) AS VARCHAR) AS series, labels, ts, value FROM both_tables),
bounds AS (SELECT date_trunc('minute', min(ts)) + CASE WHEN date_trunc('minute', min(ts)) = min(ts) THEN INTERVAL 0 MINUTE ELSE INTERVAL 1 MINUTE END AS t0,
                  date_trunc('minute', max(ts)) AS t1 FROM both_tables),
instants AS (SELECT unnest(generate_series(t0, t1, INTERVAL 1 MINUTE)) AS t FROM bounds),
idle AS (
  SELECT i.t, s.series, s.labels, s.ts, s.value, lag(s.value) OVER (PARTITION BY i.t, s.series ORDER BY s.ts, s.value) AS pv
  FROM instants i JOIN s ON s.ts > i.t - INTERVAL 1 MINUTE AND s.ts <= i.t
  WHERE s.metric = 'node_cpu_seconds_total' AND s.labels['mode'] = 'idle'),
rates AS (
  SELECT t, any_value(labels)['instance'] AS instance,
         (arg_max(value, (ts, value)) - arg_min(value, (ts, value)) + sum(CASE WHEN value < pv THEN pv ELSE 0 END))
           / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS rate
  FROM idle GROUP BY t, series HAVING max(ts) > min(ts)),
gauges AS (
  SELECT i.t, s.metric, s.series, any_value(s.labels) AS labels, arg_max(s.value, (s.ts, s.value)) AS value
  FROM instants i JOIN s ON s.ts > i.t - INTERVAL 5 MINUTE AND s.ts <= i.t
  WHERE s.metric <> 'node_cpu_seconds_total' GROUP BY i.t, s.metric, s.series),
wide AS (
  SELECT t, any_value(labels) AS labels,
         max(value) FILTER (WHERE metric = 'node_memory_MemTotal_bytes') AS total,
         max(value) FILTER (WHERE metric = 'node_memory_MemFree_bytes') AS free,
         max(value) FILTER (WHERE metric = 'node_memory_Cached_bytes') AS cached,
         max(value) FILTER (WHERE metric = 'node_memory_Buffers_bytes') AS buffers,
         max(value) FILTER (WHERE metric = 'node_filesystem_size_bytes') AS size,
         max(value) FILTER (WHERE metric = 'node_filesystem_avail_bytes') AS avail,
         max(value) FILTER (WHERE metric = 'redis_keyspace_hits_total') AS hits,
         max(value) FILTER (WHERE metric = 'redis_keyspace_misses_total') AS misses
  FROM gauges GROUP BY t, series),
panels AS (
  SELECT t, 'cpu' AS panel, instance, 100 - 100 * avg(rate) AS percent FROM rates GROUP BY t, instance
  UNION ALL
  SELECT t, 'memory', labels['instance'], 100 * (1 - (free + cached + buffers) / nullif(total, 0)) FROM wide
  UNION ALL
  SELECT t, 'disk', labels['instance'], 100 - 100 * avail / nullif(size, 0) FROM wide
  WHERE labels['mountpoint'] = '/' AND coalesce(labels['fstype'], '') <> 'rootfs'
  UNION ALL
  SELECT t, 'cache', labels['instance'], 100 * hits / nullif(hits + misses, 0) FROM wide)
SELECT CAST(t AS TIMESTAMP) AS t, panel, instance, max(percent) AS percent
FROM panels WHERE percent IS NOT NULL GROUP BY t, panel, instance
