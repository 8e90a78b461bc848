SELECT row_id, delivery_id, image_id, label_name, confidence,
    dropped_null, dropped_blank, dropped_na
FROM marked_rows
WHERE dropped_null OR dropped_blank OR dropped_na
