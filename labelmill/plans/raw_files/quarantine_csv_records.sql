SELECT record_id, file_id, CASE
    WHEN file_id NOT IN (SELECT file_id FROM csv_files) THEN 'unlisted_file'
    WHEN key_position IS NULL THEN 'no_key_column'
    WHEN raw_text = '' THEN 'empty_line'
    WHEN fields = names THEN 'repeated_header'
    WHEN len(fields) < len(names) THEN 'short_record'
    WHEN len(fields) > len(names) THEN 'long_record'
    WHEN NOT kept THEN 'blank_key'
END AS reason, raw_text
FROM records
WHERE file_id NOT IN (SELECT file_id FROM csv_files)
    OR NOT kept OR fields = names OR len(fields) <> len(names)
