SELECT record_id, file_id, fields[key_position] AS image_id,
    nullif(fields[list_position(names, 'LabelName')], '') AS label_name,
    nullif(fields[list_position(names, 'Confidence')], '') AS confidence,
    (
        len(list_filter(fields[:len(names)], lambda field: field <> ''))
        - list_count([image_id, label_name, confidence])
    )::INTEGER AS extra_values
FROM records
WHERE kept
