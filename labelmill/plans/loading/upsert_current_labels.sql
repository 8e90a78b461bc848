SELECT DISTINCT ON (image_id, label_name) image_id, label_name, confidence, exported_at, row_id
FROM labelled_rows
ORDER BY exported_at DESC NULLS LAST, row_id DESC
