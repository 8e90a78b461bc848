SELECT run_id, dataset_id, run_no, stamp,
    run_no < max(run_no) OVER (PARTITION BY dataset_id, stamp) AS stamp_reused, stored_count
FROM (
    SELECT *, strftime(started_at, '%Y%m%d_%H%M%S') AS stamp,
        row_number() OVER (PARTITION BY dataset_id ORDER BY started_at, run_id)::INTEGER AS run_no
    FROM runs
)
