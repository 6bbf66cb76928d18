-- Events and distinct users of the last day, and all catalogue rows.
SELECT (SELECT count(*) FROM user_events WHERE event_time >= TIMESTAMPTZ '2026-12-31 00:00:00+00'
          AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00') AS total_events,
       (SELECT count(DISTINCT user_id) FROM user_events WHERE event_time >= TIMESTAMPTZ '2026-12-31 00:00:00+00'
          AND event_time <= TIMESTAMPTZ '2027-01-01 00:00:00+00') AS active_users,
       (SELECT count(*) FROM shops) AS total_shops
