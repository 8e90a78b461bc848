SELECT file_id, headers.key_position IS NOT NULL AS success,
    CASE WHEN success THEN count(record_id) END AS initial_count,
    CASE WHEN success THEN count(*) FILTER (kept) END AS transformed_count,
    CASE WHEN success THEN count(*) FILTER (NOT kept) END AS filtered_count
FROM headers LEFT JOIN records USING (file_id)
GROUP BY file_id, success
