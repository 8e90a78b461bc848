WITH
stored AS (
    SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS type_name,
        row_number() OVER () AS place
    FROM (DESCRIBE lineitem)
),
nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM lineitem)
    ON COLUMNS(*) INTO NAME column_name VALUE null_count
),
required (column_name, required_type) AS (
    VALUES ('l_orderkey', 'bigint'), ('l_quantity', 'string'), ('l_returnflag', 'string'),
        ('l_comment', 'string')
)
SELECT 'ordered_columns' AS rule_type, '' AS column_name,
    string_agg(stored.column_name, ',' ORDER BY place) AS observed,
    observed = 'l_orderkey,l_partkey,l_suppkey' AS success
FROM stored
UNION ALL
SELECT 'not_null', column_name, null_count::VARCHAR, null_count = 0 FROM nulls
UNION ALL
SELECT 'not_null', 'L_ORDERKEY', NULL, false
UNION ALL
SELECT 'row_count', '', count(*)::VARCHAR, count(*) BETWEEN 10000 AND 1000000 FROM lineitem
UNION ALL
SELECT 'column_type', column_name, type_name, type_name IS NOT DISTINCT FROM required_type
FROM required LEFT JOIN stored USING (column_name)
