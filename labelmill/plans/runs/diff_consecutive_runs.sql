WITH
copies AS (SELECT *, count(*) AS n FROM stored_rows GROUP BY ALL),
pairs AS (
    SELECT this.run_id, previous.run_id AS previous_run_id,
        this.stored_count AS size, previous.stored_count AS previous_size
    FROM successful_runs this
    JOIN successful_runs previous
        ON previous.dataset_id = this.dataset_id AND previous.run_no = this.run_no - 1
),
shared AS (
    SELECT pairs.run_id, sum(least(a.n, b.n))::BIGINT AS n
    FROM pairs
    JOIN copies a ON a.run_id = pairs.run_id
    JOIN copies b ON b.run_id = previous_run_id
        AND a.image_id IS NOT DISTINCT FROM b.image_id
        AND a.label_name IS NOT DISTINCT FROM b.label_name
        AND a.confidence IS NOT DISTINCT FROM b.confidence
    GROUP BY pairs.run_id
)
SELECT run_id, previous_run_id, size - coalesce(n, 0) AS added_count,
    previous_size - coalesce(n, 0) AS removed_count, coalesce(n, 0) AS unchanged_count
FROM pairs LEFT JOIN shared USING (run_id)
