SELECT run_id, document IS NOT NULL AS readable,
    CASE json_type(document, '$.success') WHEN 'BOOLEAN'
        THEN (document ->> '$.success') = 'true' END AS success,
    CASE json_type(document, '$.timestamp') WHEN 'VARCHAR'
        THEN document ->> '$.timestamp' END AS reported_at,
    counts[1] AS initial_count, counts[2] AS transformed_count,
    counts[3] AS filtered_count, counts[4] AS validated_count,
    CASE json_type(document, '$.sample_rows') WHEN 'ARRAY'
        THEN json_array_length(document, '$.sample_rows')::INTEGER END AS sample_count,
    CASE json_type(document, '$.output_path') WHEN 'VARCHAR'
        THEN document ->> '$.output_path' END AS output_path,
    CASE json_type(document, '$.error') WHEN 'VARCHAR' THEN document ->> '$.error' END AS error
FROM reports
