-- Spike or growth in daily changes over the 30 days before 2027-01-01.
WITH d AS (SELECT CAST(change_time AS DATE) AS day, count(*) AS n FROM shops_change_log
           WHERE change_time > TIMESTAMPTZ '2026-12-02 00:00:00+00' GROUP BY 1),
s AS (SELECT avg(n) AS a, stddev_samp(n) AS sd, max(n) AS mx, max(n) FILTER (WHERE day = DATE '2026-12-31') AS y FROM d),
r AS (SELECT *, CASE WHEN y > a + 2 * sd THEN 'spike' WHEN mx > 3 * a THEN 'growth' END AS reason FROM s)
SELECT CAST(a AS DOUBLE) AS avg_changes, CAST(sd AS DOUBLE) AS std_changes, CAST(mx AS BIGINT) AS max_changes,
       CAST(y AS BIGINT) AS yesterday_changes, reason IS NOT NULL AS anomaly, reason FROM r
