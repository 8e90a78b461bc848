SELECT run_id, dataset_id, stored_count AS rows_removed
FROM runs
WHERE started_at < (SELECT max(started_at) - INTERVAL 7 DAY FROM run_log)
    AND run_id NOT IN (SELECT run_id FROM successful_runs WHERE is_latest)
