SELECT image_id, label_name, count(*) AS row_count, count(DISTINCT delivery_id) AS delivery_count,
    min(row_id) AS first_row_id, count(DISTINCT confidence) > 1 AS conflicting
FROM labelled_rows
GROUP BY image_id, label_name
HAVING count(*) > 1
