-- Events, visitors and messages of the last 30 days by age band, profession and shop category.
WITH people AS (
  SELECT user_id, (age // 5 * 5) || '-' || (age // 5 * 5 + 4) AS age_band, lower(trim(profession)) AS profession
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY registration_time DESC, age, profession COLLATE "C",
                                                                interests COLLATE "C") AS n FROM app_users) WHERE n = 1),
kinds AS (SELECT DISTINCT shop_name, lower(trim(category)) AS category FROM shops WHERE category IS NOT NULL)
SELECT age_band, profession, category, count(*) AS events, count(DISTINCT e.user_id) AS visitors,
       count(*) FILTER (WHERE poi_info <> '') AS messages
FROM user_events e LEFT JOIN people p ON p.user_id = e.user_id LEFT JOIN kinds k ON k.shop_name = e.poi_name
WHERE poi_name <> '' AND event_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
GROUP BY ALL
