SELECT record_id, generate_subscripts(fields, 1)::INTEGER AS field_no, unnest(fields) AS field_text
FROM records
