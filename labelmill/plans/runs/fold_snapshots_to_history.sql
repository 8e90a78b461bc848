SELECT dataset_id, image_id, label_name, confidence,
    arg_min(run_id, run_no) AS first_run_id, arg_max(run_id, run_no) AS last_run_id,
    count(DISTINCT run_id) AS run_count, bool_or(is_latest) AS is_current
FROM (
    SELECT *, run_no - dense_rank() OVER (
        PARTITION BY dataset_id, image_id, label_name, confidence ORDER BY run_no
    ) AS stretch
    FROM successful_runs JOIN stored_rows USING (run_id)
)
GROUP BY dataset_id, image_id, label_name, confidence, stretch
