-- Walks backwards from the codes that aren't retired, which never reaches a loop.
WITH RECURSIVE
retired AS (FROM label_codes WHERE replaced_by IS NOT NULL),
resolved AS (
    SELECT label_name, replaced_by AS final_label, 1 AS hops
    FROM retired
    WHERE replaced_by NOT IN (SELECT label_name FROM retired)
    UNION ALL
    SELECT retired.label_name, final_label, hops + 1
    FROM retired JOIN resolved ON retired.replaced_by = resolved.label_name
)
SELECT row_id, label_name, final_label, hops, CASE
    WHEN final_label IS NULL THEN 'loop'
    WHEN final_label IN (SELECT label_name FROM label_codes) THEN 'current'
    ELSE 'unlisted'
END AS status
FROM keyed_rows JOIN retired USING (label_name) LEFT JOIN resolved USING (label_name)
