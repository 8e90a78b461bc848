SELECT row_id, lower(regexp_extract(image_id, '[0-9a-fA-F]{16}')) AS image_id, label_name,
    CASE WHEN regexp_full_match(confidence, '[0-9]+(\.[0-9]+)?')
        AND try_cast(confidence AS DOUBLE) <= 1
    THEN try_cast(confidence AS DOUBLE) END AS confidence
FROM label_rows
WHERE regexp_full_match(
    label_rows.image_id, '[\pZ\t-\r\x1c-\x1f\x85]*[0-9a-fA-F]{16}[\pZ\t-\r\x1c-\x1f\x85]*'
)
