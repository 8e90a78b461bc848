SELECT DISTINCT ON (suite, rule_type, column_name)
    suite, rule_type, column_name, column_list, min_value, max_value, type_name, severity
FROM (
    SELECT * REPLACE (
        CASE WHEN column_list IS NOT NULL THEN coalesce(array_to_string(column_list, ','), '') END
        AS column_list
    ), 1 AS save_no
    FROM current_rules
    UNION ALL BY NAME
    SELECT *, 'parquet_output_suite' AS suite, 'error' AS severity, 2 AS save_no,
        CASE rule_type WHEN 'ordered_columns' THEN 'ImageID,LabelName,Confidence' END
            AS column_list,
        CASE rule_type WHEN 'row_count' THEN 1 END AS min_value,
        CASE rule_type WHEN 'column_type' THEN 'str' END AS type_name
    FROM default_rules
)
ORDER BY save_no DESC
