WITH
cells AS (
    SELECT column_name, cell, count(*) OVER (PARTITION BY column_name, cell) AS copies
    FROM wide_labels UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
),
names AS (SELECT column_name FROM (DESCRIBE wide_labels) WHERE column_name <> 'row_id')
SELECT column_name, count(copies) AS row_count, count(copies) - count(cell) AS null_count,
    null_count + count(*) FILTER (regexp_full_match(cell, '[\pZ\t-\r\x1c-\x1f\x85]*'))
        AS blank_count,
    count(DISTINCT cell) AS distinct_count,
    min(length(cell))::INTEGER AS min_length, max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY copies DESC, cell) FILTER (cell IS NOT NULL) AS top_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
