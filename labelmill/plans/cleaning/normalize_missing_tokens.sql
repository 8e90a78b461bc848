SELECT row_id, image_id,
    CASE WHEN label_name NOT IN (FROM missing_tokens) THEN label_name END AS label_name,
    CASE WHEN confidence NOT IN (FROM missing_tokens) THEN confidence END AS confidence
FROM marked_rows
WHERE NOT dropped_na
