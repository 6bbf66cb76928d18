-- Created, updated, deleted and total changes per UTC day, newest first.
SELECT CAST(change_time AS DATE) AS day,
       count(*) FILTER (WHERE change_type = 'CREATE') AS new_shops,
       count(*) FILTER (WHERE change_type = 'UPDATE') AS updated_shops,
       count(*) FILTER (WHERE change_type = 'DELETE') AS deleted_shops,
       count(*) AS total_changes
FROM shops_change_log GROUP BY 1 ORDER BY 1 DESC NULLS LAST
