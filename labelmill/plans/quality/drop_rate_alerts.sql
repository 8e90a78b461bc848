WITH days AS (
    SELECT feed, received_day, count(*) AS initial_count,
        count(*) FILTER (dropped_blank) AS filtered_count
    FROM delivered_rows
    GROUP BY feed, received_day
)
SELECT today.*, sum(earlier.filtered_count) / sum(earlier.initial_count) AS baseline_rate, (
    today.filtered_count * sum(earlier.initial_count)
    > 2 * sum(earlier.filtered_count) * today.initial_count
) IS TRUE AS alert
FROM days today
LEFT JOIN days earlier ON earlier.feed = today.feed
    AND earlier.received_day BETWEEN today.received_day - 7 AND today.received_day - 1
GROUP BY today.feed, today.received_day, today.initial_count, today.filtered_count
