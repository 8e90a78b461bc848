SELECT file_id, len(names)::INTEGER AS column_count, key_position,
    key_position IS NOT NULL AS has_key,
    names = ['ImageID', 'LabelName', 'Confidence'] AS ordered_match,
    (len(names) - len(list_distinct(names)))::INTEGER AS repeated_names
FROM headers
