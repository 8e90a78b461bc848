SELECT r.label_name, CASE WHEN c.label_name IS NULL THEN 'unknown' ELSE 'retired' END AS status,
    count(*) AS row_count, count(DISTINCT image_id) AS image_count, min(row_id) AS first_row_id
FROM labelled_rows r LEFT JOIN label_codes c ON c.label_name = r.label_name
WHERE c.label_name IS NULL OR replaced_by IS NOT NULL
GROUP BY ALL
