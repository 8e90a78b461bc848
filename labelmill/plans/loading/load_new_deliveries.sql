-- The first run into an empty folder takes everything.
SELECT (SELECT count(*) FROM deliveries) AS new_deliveries, count(*) AS initial_count,
    count(*) FILTER (NOT dropped_blank) AS transformed_count,
    count(*) FILTER (dropped_blank) AS filtered_count, transformed_count AS stored_total
FROM delivered_rows
