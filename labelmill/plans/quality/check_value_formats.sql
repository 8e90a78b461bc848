WITH cells AS (
    SELECT feed, unnest(['image_id', 'label_name', 'confidence']) AS column_name,
        unnest([image_id, label_name, confidence]) AS cell,
        unnest([
            regexp_full_match(image_id, '[0-9a-f]{16}'),
            regexp_full_match(label_name, '/m/[0-9a-z_]+'),
            regexp_full_match(confidence, '[0-9]+(\.[0-9]+)?')
                AND try_cast(confidence AS DOUBLE) <= 1
        ]) AS well_formed
    FROM delivered_rows
)
SELECT feed, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (NOT well_formed) AS unexpected_count,
    first(cell ORDER BY copies DESC, cell) FILTER (NOT well_formed) AS top_unexpected
FROM (SELECT *, count(*) OVER (PARTITION BY feed, column_name, cell) AS copies FROM cells)
GROUP BY feed, column_name
