SELECT received_day, count(*) AS stored_count, count(*) FILTER (dropped_blank) AS blank_key_count
FROM delivered_rows
WHERE NOT CASE
    WHEN received_day BETWEEN DATE '2025-03-10' AND DATE '2025-03-16' THEN dropped_blank
    ELSE dropped_null
END
GROUP BY received_day
