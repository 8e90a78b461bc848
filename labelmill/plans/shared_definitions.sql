-- Terms that the specifications of several jobs use. DuckDB dialect.
WITH
missing_tokens AS (
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
        '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS token
),

-- Label rows with the verdict of each key policy.
marked_rows AS (
    SELECT *,
        coalesce(image_id, '') = '' AS dropped_null,
        regexp_full_match(coalesce(image_id, ''), '[\pZ\t-\r\x1c-\x1f\x85]*') AS dropped_blank,
        coalesce(image_id, '') IN (FROM missing_tokens) AS dropped_na
    FROM label_rows
),
keyed_rows AS (FROM marked_rows WHERE NOT dropped_blank),
labelled_rows AS (FROM keyed_rows WHERE label_name IS NOT NULL),
delivered_rows AS (
    SELECT *, received_at::DATE AS received_day FROM marked_rows JOIN deliveries USING (delivery_id)
),

-- Headers and raw records, split into fields.
split_texts AS (
    SELECT is_header, id, CASE WHEN coalesce(text, '') = '' THEN [] ELSE list_transform(
        regexp_extract_all(',' || text, ',("([^"]|"")*"?)?[^,]*'),
        lambda field: replace(regexp_extract(field, '^,"(([^"]|"")*)', 1), '""', '"')
            || regexp_replace(field, '^,("([^"]|"")*"?)?', '')
    ) END AS fields
    FROM (
        SELECT true AS is_header, file_id AS id,
            regexp_replace(header_text, '^\x{feff}', '') AS text
        FROM csv_files
        UNION ALL
        SELECT false, record_id, raw_text FROM csv_records
    )
),
headers AS (
    SELECT csv_files.*, fields AS names, list_position(fields, 'ImageID') AS key_position
    FROM csv_files JOIN split_texts ON is_header AND id = file_id
),
records AS (
    SELECT csv_records.*, fields, names, key_position, NOT regexp_full_match(
        coalesce(fields[key_position], ''), '[\pZ\t-\r\x1c-\x1f\x85]*'
    ) AS kept
    FROM csv_records
    JOIN split_texts ON NOT is_header AND id = record_id
    LEFT JOIN headers USING (file_id)
),

-- Each logged run once, with what it stored.
runs AS (
    SELECT *,
        (SELECT count(*) FROM stored_rows s WHERE s.run_id = r.run_id) AS stored_count,
        (
            SELECT count(*) FROM stored_rows s WHERE s.run_id = r.run_id AND image_id IS NULL
        ) AS null_key_count,
        list_transform(stored_schema, lambda entry: entry.column_name) AS names,
        list_transform(stored_schema, lambda entry: entry.type_name) AS types
    FROM (SELECT DISTINCT * FROM run_log) r
),
successful_runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY dataset_id ORDER BY started_at, run_id) AS run_no,
        run_no = count(*) OVER (PARTITION BY dataset_id) AS is_latest
    FROM runs
    WHERE exit_code = 0
),

-- Each run's report as JSON, null if unreadable, and its four counts.
reports AS (
    SELECT *, list_transform(
        ['initial_count', 'transformed_count', 'filtered_count', 'validated_count'],
        lambda name: CASE
            WHEN json_type(document, '$.statistics.' || name) IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(document, '$.statistics.' || name) AS BIGINT)
        END
    ) AS counts
    FROM (
        SELECT *, CASE WHEN json_type(try_cast(report AS JSON)) = 'OBJECT'
            THEN try_cast(report AS JSON) END AS document
        FROM runs
    )
),

current_rules AS (
    SELECT suite, rule_type, coalesce(column_name, '') AS column_name, params.*, severity
    FROM suite_rules
    QUALIFY edit_id = max(edit_id) OVER (
        PARTITION BY suite, rule_type, coalesce(suite_rules.column_name, '')
    )
),
default_rules (rule_type, column_name) AS (
    VALUES ('ordered_columns', ''), ('not_null', 'ImageID'), ('row_count', ''),
        ('column_type', 'ImageID'), ('column_type', 'LabelName'), ('column_type', 'Confidence')
)
