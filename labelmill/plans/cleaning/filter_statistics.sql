SELECT policy, initial_count, initial_count - filtered_count AS transformed_count, filtered_count,
    filtered_count / nullif(initial_count, 0) AS drop_rate
FROM (
    SELECT unnest(['null', 'blank', 'na']) AS policy, count(*) AS initial_count, unnest([
        count(*) FILTER (dropped_null), count(*) FILTER (dropped_blank),
        count(*) FILTER (dropped_na)
    ]) AS filtered_count
    FROM marked_rows
)
