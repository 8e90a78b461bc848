SELECT coalesce(strftime(started_at, '%Y-%m-%d'), 'unlogged') AS run_day,
    count(DISTINCT run_id) AS run_count, count(*) AS row_count,
    count(*) FILTER (image_id IS NULL) AS null_key_count,
    (count(*) + 999999) // 1000000 AS file_count
FROM stored_rows LEFT JOIN (SELECT DISTINCT run_id, started_at FROM run_log) USING (run_id)
GROUP BY run_day
