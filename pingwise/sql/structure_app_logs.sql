-- Application log lines split into time, level, logger and message (both text layouts).
WITH m AS (
  SELECT path, value,
         regexp_full_match(value, '(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3})(?: - | )([A-Z]+)(?: - | )(\S+) - (.*)') AS ok
  FROM app_log_lines)
SELECT path,
       CASE WHEN ok THEN strptime(regexp_extract(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}),', 1), '%Y-%m-%d %H:%M:%S')
                        + to_milliseconds(CAST(regexp_extract(value, '^\S+ \S+,(\d{3})', 1) AS INTEGER)) END AS ts,
       CASE WHEN ok THEN regexp_extract(value, '^\S+ \S+(?: - | )([A-Z]+)(?: - | )(\S+) - ', 1) END AS level,
       CASE WHEN ok THEN regexp_extract(value, '^\S+ \S+(?: - | )([A-Z]+)(?: - | )(\S+) - ', 2) END AS logger,
       CASE WHEN ok THEN regexp_extract(value, '^\S+ \S+(?: - | )[A-Z]+(?: - | )\S+ - (.*)$', 1) ELSE value END AS message
FROM m
