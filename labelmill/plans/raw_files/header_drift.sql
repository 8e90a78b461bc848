SELECT file_id, feed, previous_file_id,
    len(list_filter(list_distinct(names), lambda name: name NOT IN earlier))::INTEGER
        AS added_count,
    len(list_filter(list_distinct(earlier), lambda name: name NOT IN names))::INTEGER
        AS removed_count,
    'ImageID' IN earlier AND 'ImageID' NOT IN names AS key_lost
FROM (
    SELECT *, lag(file_id) OVER arrival AS previous_file_id, lag(names) OVER arrival AS earlier
    FROM headers
    WINDOW arrival AS (PARTITION BY feed ORDER BY received_at, file_id)
)
WHERE names <> earlier
