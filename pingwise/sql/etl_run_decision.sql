-- Whether the catalogue job runs on 2027-01-01 (last success 2026-12-28 05:00): first rule that holds.
WITH d AS (SELECT CAST(change_time AS DATE) AS day, count(*) AS n FROM shops_change_log
           WHERE change_time > TIMESTAMPTZ '2026-12-02 00:00:00+00' GROUP BY 1),
s AS (SELECT avg(n) AS a, stddev_samp(n) AS sd, max(n) AS mx, max(n) FILTER (WHERE day = DATE '2026-12-31') AS y FROM d),
anomaly AS (SELECT coalesce(y > a + 2 * sd, false) OR coalesce(mx > 3 * a, false) AS hit FROM s),
cal AS (SELECT (SELECT count(*) FROM holidays WHERE day BETWEEN DATE '2027-01-01' AND DATE '2027-01-03') > 0
               OR month(DATE '2027-01-01') IN (12, 1, 7) OR (month(DATE '2027-01-01') = 9 AND day(DATE '2027-01-01') <= 15) AS hit),
r AS (SELECT CASE WHEN cal.hit THEN 'calendar'
                  WHEN floor((epoch(TIMESTAMP '2027-01-01 00:00:00') - epoch(TIMESTAMP '2026-12-28 05:00:00')) / 86400) >= 7 THEN 'weekly'
                  WHEN anomaly.hit THEN 'anomaly' END AS reason
      FROM cal, anomaly)
SELECT reason IS NOT NULL AS run, reason FROM r
