-- Generated or reused per request: a recursive walk of each segment's requests in time order.
WITH RECURSIVE keyed AS (
  SELECT r.request_id, r.request_time, k.segment_key,
         CASE WHEN lower(r.poi.category) IN ('ristorante', 'bar', 'abbigliamento', 'supermercato') THEN 48 ELSE 24 END AS ttl
  FROM message_requests r JOIN (
SELECT request_id, md5(
  CAST(5 * floor(coalesce(profile.age, 0) / 5) AS BIGINT) || '-' || CAST(5 * floor(coalesce(profile.age, 0) / 5) + 4 AS BIGINT)
  || ':' || lower(coalesce(profile.profession, ''))
  || ':' || array_to_string(list_sort(list_filter(list_transform(string_split(coalesce(profile.interests, ''), ','),
                                                                 lambda x: lower(trim(x))), lambda x: x <> '')), ',')
  || ':' || lower(coalesce(poi.name, '')) || ':' || lower(coalesce(poi.category, ''))) AS segment_key
FROM message_requests
  ) k USING (request_id)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY segment_key ORDER BY request_time, request_id) AS n FROM keyed),
walk AS (
  SELECT segment_key, n, request_id, request_time AS g, 'generated' AS status FROM numbered WHERE n = 1
  UNION ALL
  SELECT x.segment_key, x.n, x.request_id,
         CASE WHEN x.request_time > w.g + x.ttl * INTERVAL 1 HOUR THEN x.request_time ELSE w.g END,
         CASE WHEN x.request_time > w.g + x.ttl * INTERVAL 1 HOUR THEN 'generated' ELSE 'reused' END
  FROM walk w JOIN numbered x ON x.segment_key = w.segment_key AND x.n = w.n + 1)
SELECT request_id, segment_key, status, CAST(g AS TIMESTAMP) AS generated_at FROM walk
