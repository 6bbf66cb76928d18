-- Filesystem used percent per host and mount point, every minute.
WITH s AS (
  SELECT DISTINCT metric, CAST(list_sort(map_entries(labels)) AS VARCHAR) AS series, labels, ts, value
  FROM metric_samples WHERE metric IN ('node_filesystem_size_bytes', 'node_filesystem_free_bytes')),
bounds AS (SELECT date_trunc('minute', min(ts)) + CASE WHEN date_trunc('minute', min(ts)) = min(ts) THEN INTERVAL 0 MINUTE ELSE INTERVAL 1 MINUTE END AS t0,
                  date_trunc('minute', max(ts)) AS t1 FROM metric_samples),
instants AS (SELECT unnest(generate_series(t0, t1, INTERVAL 1 MINUTE)) AS t FROM bounds),
gauges AS (
  SELECT i.t, s.metric, s.series, any_value(s.labels) AS labels, arg_max(s.value, (s.ts, s.value)) AS value
  FROM instants i JOIN s ON s.ts > i.t - INTERVAL 5 MINUTE AND s.ts <= i.t
  GROUP BY i.t, s.metric, s.series),
per AS (
  SELECT t, series, any_value(labels) AS labels,
         max(CASE WHEN metric = 'node_filesystem_size_bytes' THEN value END) AS size,
         max(CASE WHEN metric = 'node_filesystem_free_bytes' THEN value END) AS free
  FROM gauges WHERE coalesce(labels['fstype'], '') <> 'tmpfs' GROUP BY 1, 2)
SELECT CAST(t AS TIMESTAMP) AS t, labels['instance'] AS instance, labels['mountpoint'] AS mountpoint,
       (size - free) / size * 100 AS percent
FROM per WHERE size IS NOT NULL AND free IS NOT NULL AND size > 0
