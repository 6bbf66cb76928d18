-- Rows stored per periodic summary after a refresh at 2027-01-01.
SELECT 'monthly_shop_summary' AS summary,
       (SELECT count(*) FROM (SELECT DISTINCT date_trunc('month', event_time), poi_name FROM user_events WHERE poi_name <> '')) AS row_count
UNION ALL
SELECT 'shop_performance_metrics',
       (SELECT count(DISTINCT poi_name) FROM user_events WHERE poi_name <> ''
          AND event_time >= TIMESTAMPTZ '2026-12-25 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00')
UNION ALL
SELECT 'user_journey_summary',
       (SELECT count(*) FROM (SELECT DISTINCT user_id, CAST(event_time AS DATE) FROM user_events WHERE poi_name <> ''))
