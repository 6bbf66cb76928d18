-- Total consumer lag per group and topic, every minute.
WITH s AS (
  SELECT DISTINCT metric, CAST(list_sort(map_entries(labels)) AS VARCHAR) AS series, labels, ts, value
  FROM metric_samples WHERE metric IN ('kafka_consumergroup_lag')),
bounds AS (SELECT date_trunc('minute', min(ts)) + CASE WHEN date_trunc('minute', min(ts)) = min(ts) THEN INTERVAL 0 MINUTE ELSE INTERVAL 1 MINUTE END AS t0,
                  date_trunc('minute', max(ts)) AS t1 FROM metric_samples),
instants AS (SELECT unnest(generate_series(t0, t1, INTERVAL 1 MINUTE)) AS t FROM bounds),
gauges AS (
  SELECT i.t, s.metric, s.series, any_value(s.labels) AS labels, arg_max(s.value, (s.ts, s.value)) AS value
  FROM instants i JOIN s ON s.ts > i.t - INTERVAL 5 MINUTE AND s.ts <= i.t
  GROUP BY i.t, s.metric, s.series)
SELECT CAST(t AS TIMESTAMP) AS t, labels['group'] AS "group", labels['topic'] AS topic, sum(value) AS lag
FROM gauges GROUP BY 1, 2, 3
