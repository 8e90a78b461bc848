SELECT run_id, run_id IN (SELECT run_id FROM run_log) AS logged,
    count(*) FILTER (is_row) AS stored_count,
    count(*) FILTER (is_row AND image_id IS NULL) AS null_key_count,
    null_key_count = 0 AS not_null_ok, stored_count >= 1 AS row_count_ok
FROM (
    SELECT run_id, true AS is_row, image_id FROM stored_rows
    UNION ALL
    SELECT run_id, false, NULL FROM run_log WHERE exit_code = 0
)
GROUP BY run_id
