WITH
sizes AS (
    SELECT deliveries.*, count(*) FILTER (NOT dropped_null) AS row_count
    FROM deliveries LEFT JOIN marked_rows USING (delivery_id)
    GROUP BY ALL
),
accepted AS (
    SELECT feed, list(row_count ORDER BY row_count) AS sorted, count(*) AS n
    FROM sizes
    WHERE received_at < TIMESTAMP '2025-03-20' AND NOT rejected
    GROUP BY feed
)
SELECT delivery_id, feed, row_count,
    coalesce(sorted[n // 20 + 1], 1) AS min_value, sorted[n - n // 20] AS max_value,
    row_count >= min_value AND (row_count <= max_value) IS NOT FALSE AS passed
FROM sizes LEFT JOIN accepted USING (feed)
WHERE received_at >= TIMESTAMP '2025-03-20'
