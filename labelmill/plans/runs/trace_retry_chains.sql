-- Walks forwards from the first attempts, which never reaches a loop.
WITH RECURSIVE attempts AS (
    SELECT run_id, run_id AS first_run_id, 1 AS attempt_no
    FROM runs
    WHERE retry_of IS NULL OR retry_of NOT IN (SELECT run_id FROM run_log)
    UNION ALL
    SELECT runs.run_id, first_run_id, attempt_no + 1
    FROM runs JOIN attempts ON runs.retry_of = attempts.run_id
)
SELECT run_id, first_run_id, attempt_no, CASE WHEN first_run_id IS NOT NULL
    THEN bool_or((exit_code = 0) IS TRUE) OVER (PARTITION BY first_run_id)
END AS recovered
FROM runs LEFT JOIN attempts USING (run_id)
