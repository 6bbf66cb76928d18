-- Rows about four users in each table.
WITH found AS (
  SELECT 'app_users' AS table_name, user_id IN (7, 9, 13, 81) AS theirs FROM app_users
  UNION ALL SELECT 'user_events', user_id IN (7, 9, 13, 81) FROM user_events
  UNION ALL SELECT 'message_requests', user_id IN (7, 9, 13, 81) FROM message_requests
  UNION ALL
  SELECT t, coalesce(regexp_matches(value, '(utente|user|user[ _]id)[\s:="\\]*0*(7|9|13|81)([^0-9]|$)', 'i'), false)
  FROM (SELECT 'ping_feed' AS t, value FROM ping_feed UNION ALL SELECT 'app_log_lines', value FROM app_log_lines
        UNION ALL SELECT 'container_log_lines', value FROM container_log_lines))
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE theirs) AS rows_erased, count(*) FILTER (WHERE NOT theirs) AS rows_left
FROM found GROUP BY table_name
