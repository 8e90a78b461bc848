SELECT row_id, image_id, label_name, confidence FROM keyed_rows
