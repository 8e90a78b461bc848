WITH
nulls AS (
    SELECT run_id, bool_or(image_id IS NULL) AS in_key, bool_or(label_name IS NULL) AS in_label,
        bool_or(confidence IS NULL) AS in_confidence
    FROM stored_rows
    GROUP BY run_id
),
results AS (
    SELECT run_id, rule_type, column_name, severity, CASE rule_type
        WHEN 'ordered_columns' THEN names = column_list AND list_count(names) = len(names)
        WHEN 'row_count'
            THEN (stored_count < min_value OR stored_count > max_value) IS NOT TRUE
        WHEN 'column_type' THEN types[list_position(names, column_name)]
            = CASE type_name WHEN 'str' THEN 'string' ELSE type_name END
        WHEN 'not_null' THEN list_contains(names, column_name) AND CASE column_name
            WHEN 'ImageID' THEN in_key IS NOT TRUE
            WHEN 'LabelName' THEN in_label IS NOT TRUE
            WHEN 'Confidence' THEN in_confidence IS NOT TRUE
        END
    END IS TRUE AS success
    FROM successful_runs JOIN current_rules USING (suite) LEFT JOIN nulls USING (run_id)
)
SELECT run_id, rule_type, column_name, success,
    bool_or(NOT success AND severity IS DISTINCT FROM 'warn') OVER (PARTITION BY run_id)
        AS run_blocked
FROM results
