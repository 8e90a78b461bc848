SELECT feed, policy,
    count(row_id) AS initial_count,
    count(*) FILTER (NOT dropped) AS transformed_count,
    count(*) FILTER (dropped) AS filtered_count,
    filtered_count / nullif(initial_count, 0) AS drop_rate
FROM (
    SELECT feed, row_id,
        unnest(['null', 'blank', 'na']) AS policy,
        unnest([dropped_null, dropped_blank, dropped_na]) AS dropped
    FROM deliveries LEFT JOIN marked_rows USING (delivery_id)
)
GROUP BY feed, policy
