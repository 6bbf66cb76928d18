-- Shops of the last seven days ranked by conversion rate, then name.
WITH p AS (
  SELECT poi_name AS shop_id, count(*) AS total_impressions,
         count(*) FILTER (WHERE poi_info <> '') / count(*)::DOUBLE AS conversion_rate
  FROM user_events
  WHERE poi_name <> '' AND event_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
  GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY conversion_rate DESC, shop_id COLLATE "C") AS INTEGER) AS rank, shop_id,
       TIMESTAMP '2026-12-25 00:00:00' AS period_start, conversion_rate, total_impressions
FROM p
