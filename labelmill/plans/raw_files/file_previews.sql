WITH first_records AS (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY record_id)::INTEGER AS preview_no
    FROM records
    WHERE kept
    QUALIFY preview_no <= 5
)
SELECT file_id, preview_no, column_name, arg_max(coalesce(fields[place], ''), place) AS cell_text
FROM (
    SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM first_records
)
GROUP BY file_id, preview_no, column_name
