WITH cells AS (
    SELECT c.*, record_id,
        CASE WHEN fields[column_no] NOT IN (FROM missing_tokens) THEN fields[column_no] END AS cell
    FROM (
        SELECT file_id, generate_subscripts(names, 1)::INTEGER AS column_no,
            unnest(names) AS column_name
        FROM headers
    ) c
    LEFT JOIN records ON records.file_id = c.file_id AND raw_text <> ''
)
SELECT file_id, column_no, column_name, CASE
    WHEN column_name = 'ImageID' OR count(record_id) = 0 THEN 'string'
    WHEN count(*) = count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]{1,18}')) THEN 'bigint'
    WHEN count(cell) = count(*) FILTER (
        regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    ) THEN 'double'
    WHEN count(cell) = count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
    ELSE 'string'
END AS inferred_type, count(record_id) - count(cell) AS missing_count
FROM cells
GROUP BY file_id, column_no, column_name
