SELECT dataset_id, arg_max(run_id, run_no) AS latest_run_id,
    arg_max(run_id, run_no) FILTER (is_valid) AS valid_run_id,
    count(*) - coalesce(max(run_no) FILTER (is_valid), 0) AS skipped_runs,
    coalesce(arg_max(stored_count, run_no) FILTER (is_valid), 0) AS published_count
FROM (
    SELECT *, names = ['ImageID', 'LabelName', 'Confidence']
        AND types = ['string', 'string', 'string']
        AND stored_count >= 1 AND null_key_count = 0 AS is_valid
    FROM successful_runs
)
GROUP BY dataset_id
