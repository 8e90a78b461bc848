SELECT record_id, file_id, array_to_string(list_transform(fields, lambda field: CASE
    WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
    ELSE field
END), ',') AS csv_text
FROM records
WHERE kept
