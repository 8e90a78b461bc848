SELECT delivery_id, count(row_id) AS initial_count,
    count(*) FILTER (NOT dropped_null) AS transformed_count,
    count(*) FILTER (dropped_null) AS filtered_count,
    transformed_count >= 1 AS passed
FROM deliveries LEFT JOIN marked_rows USING (delivery_id)
GROUP BY delivery_id
