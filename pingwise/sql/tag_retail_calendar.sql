-- Retail period of every event date.
WITH days AS (SELECT DISTINCT CAST(event_time AS DATE) AS day FROM user_events),
h AS (SELECT d.day, min((h.day, h.name)) AS first_holiday FROM days d JOIN holidays h
        ON h.day BETWEEN d.day AND d.day + INTERVAL 2 DAY GROUP BY d.day)
SELECT days.day,
       CASE WHEN h.first_holiday IS NOT NULL THEN 'holiday' WHEN month(days.day) = 12 THEN 'christmas'
            WHEN month(days.day) = 1 THEN 'winter_sales' WHEN month(days.day) = 7 THEN 'summer_sales'
            WHEN month(days.day) = 9 AND day(days.day) <= 15 THEN 'back_to_school' END AS period,
       h.first_holiday[2] AS holiday
FROM days LEFT JOIN h ON days.day = h.day
