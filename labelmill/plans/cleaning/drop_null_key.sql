SELECT row_id, image_id, label_name, confidence FROM marked_rows WHERE NOT dropped_null
