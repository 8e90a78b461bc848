SELECT run_id, counts[2] AS claimed_count, stored_count AS validated_count, CASE
    WHEN validated_count = claimed_count THEN 'match'
    WHEN validated_count < claimed_count THEN 'short'
    WHEN validated_count > claimed_count THEN 'surplus'
    ELSE 'unknown'
END AS status
FROM reports
WHERE exit_code = 0
