-- Container runtime JSON log lines: stream, tag, container name, time and log text.
WITH j AS (
  SELECT path, CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
                    THEN value END AS js
  FROM container_log_lines)
SELECT path, json_extract_string(js, '$.stream') AS stream, json_extract_string(js, '$.attrs.tag') AS tag,
       list_filter(string_split(json_extract_string(js, '$.attrs.tag'), '|'), lambda x: x <> '')[1] AS container_name,
       CAST(TRY_CAST(regexp_replace(json_extract_string(js, '$.time'), '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) AS TIMESTAMP) AS time,
       json_extract_string(js, '$.log') AS log
FROM j
