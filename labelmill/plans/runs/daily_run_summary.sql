SELECT started_at::DATE AS run_day,
    count(*) FILTER (exit_code = 0) AS succeeded_runs,
    count(*) FILTER (exit_code <> 0) AS failed_runs,
    count(*) FILTER (exit_code IS NULL) AS stopped_runs,
    count(*) FILTER (reported) AS reported_runs,
    count(*) FILTER (reported AND counts[1] <> counts[2]::HUGEINT + counts[3])
        AS inconsistent_runs,
    try_cast(coalesce(sum(counts[1]) FILTER (reported), 0) AS BIGINT) AS initial_count,
    try_cast(coalesce(sum(counts[2]) FILTER (reported), 0) AS BIGINT) AS transformed_count,
    try_cast(coalesce(sum(counts[3]) FILTER (reported), 0) AS BIGINT) AS filtered_count
FROM (SELECT *, exit_code = 0 AND list_count(counts[:3]) = 3 AS reported FROM reports)
GROUP BY run_day
