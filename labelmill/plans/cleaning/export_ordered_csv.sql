SELECT row_number() OVER (ORDER BY row_id) AS record_no,
    ((record_no - 1) // 50000 + 1)::INTEGER AS file_no,
    image_id, nullif(label_name, '') AS label_name, nullif(confidence, '') AS confidence
FROM keyed_rows
