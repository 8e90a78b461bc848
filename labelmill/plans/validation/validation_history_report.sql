SELECT started_at::DATE AS run_day, rule_type, column_name, count(*) AS runs_checked,
    count(*) FILTER (failed) AS runs_failed,
    first(run_id ORDER BY started_at DESC, run_id DESC) FILTER (failed) AS last_failed_run
FROM (
    SELECT *, CASE rule_type
        WHEN 'ordered_columns' THEN names = ['ImageID', 'LabelName', 'Confidence']
        WHEN 'not_null' THEN list_contains(names, 'ImageID') AND null_key_count = 0
        WHEN 'row_count' THEN stored_count >= 1
        ELSE types[list_position(names, column_name)] = 'string'
    END IS NOT TRUE AS failed
    FROM (
        SELECT *, unnest((SELECT list(default_rules) FROM default_rules), recursive := true)
        FROM successful_runs
    )
)
GROUP BY run_day, rule_type, column_name
