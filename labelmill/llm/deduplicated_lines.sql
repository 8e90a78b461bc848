WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no FROM split
), windows AS (
    SELECT doc_id, line_no, list(trim(line, ' ' || chr(9) || chr(13))) OVER (
        PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS content
    FROM lines
), compared AS (
    SELECT doc_id, line_no, first(doc_id) OVER alike AS first_doc, first(line_no) OVER alike AS first_line
    FROM windows
    WHERE len(content) = 3 AND content <> ['', '', '']
    WINDOW alike AS (PARTITION BY content ORDER BY doc_id, line_no)
), covered AS (
    SELECT DISTINCT doc_id, covered_no AS line_no, true AS removed
    FROM (SELECT *, unnest(range(line_no, line_no + 3)) AS covered_no FROM compared)
    WHERE doc_id <> first_doc OR covered_no >= first_line + 3
), marked AS (
    SELECT *, removed AND lag(removed) OVER (PARTITION BY doc_id ORDER BY line_no) IS NULL AS starts_span
    FROM lines LEFT JOIN covered USING (doc_id, line_no)
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (removed IS NULL), '') AS text,
       count(*) AS n_lines, count(removed) AS removed_lines,
       count(*) FILTER (starts_span) AS n_cuts
FROM marked
GROUP BY doc_id
