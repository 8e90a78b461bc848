SELECT run_id, names IS NOT DISTINCT FROM expected AS ordered_match,
    coalesce(array_to_string(list_filter(
        expected, lambda name: list_position(names, name) IS NULL
    ), ','), '') AS missing_columns,
    coalesce(array_to_string(list_filter(
        expected, lambda name: list_position(names, name) IS NOT NULL
            AND types[list_position(names, name)] IS DISTINCT FROM 'string'
    ), ','), '') AS mistyped_columns,
    len(list_filter(names, lambda name: list_position(expected, name) IS NULL))::INTEGER
        AS extra_count
FROM (SELECT *, ['ImageID', 'LabelName', 'Confidence'] AS expected FROM runs)
WHERE stored_schema IS NOT NULL
