WITH contents AS (
    SELECT run_id, list_sort(list(to_json([image_id, label_name, confidence])::VARCHAR)) AS content
    FROM stored_rows
    GROUP BY run_id
)
SELECT run_id,
    first_value(run_id) OVER (PARTITION BY dataset_id, content ORDER BY run_no) AS first_run_id,
    stored_count
FROM successful_runs LEFT JOIN contents USING (run_id)
QUALIFY run_id <> first_run_id
