SELECT record_id, file_id, fields[list_position(loose, 'imageid')] AS image_id,
    nullif(fields[list_position(loose, 'labelname')], '') AS label_name,
    nullif(fields[list_position(loose, 'confidence')], '') AS confidence
FROM (
    SELECT *, list_transform(names, lambda name: translate(
        name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ _', 'abcdefghijklmnopqrstuvwxyz'
    )) AS loose
    FROM records
    WHERE key_position IS NULL
)
WHERE NOT regexp_full_match(image_id, '[\pZ\t-\r\x1c-\x1f\x85]*')
