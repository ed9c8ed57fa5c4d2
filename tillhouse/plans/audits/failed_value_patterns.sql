WITH failed AS (
    SELECT 'order_date' AS column_name, order_date AS value, file_path FROM checked_feed WHERE bad_order_date
    UNION ALL SELECT 'ship_date', ship_date, file_path FROM checked_feed WHERE bad_ship_date
    UNION ALL SELECT 'sales', sales, file_path FROM checked_feed WHERE bad_sales
),
tried AS (
    SELECT *, replace(regexp_replace(trim(value, ' '), '^\$', ''), ',', '') AS plain, CASE
        WHEN column_name = 'sales' THEN NOT regexp_matches(value, '(^|\D),|,\d{0,2}(\D|$)|,\d{4}')
            AND regexp_full_match(plain, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(plain AS DOUBLE))
        WHEN value LIKE '%0000%' THEN false
        WHEN regexp_full_match(value, ' *\d\d?/\d\d?/\d{4} *') THEN try_strptime(trim(value), '%d/%m/%Y') IS NOT NULL
        WHEN regexp_full_match(value, ' *\d{4}-\d\d-\d\d *') THEN try_strptime(trim(value), '%Y-%m-%d') IS NOT NULL
        WHEN regexp_full_match(value, ' *\d\d\.\d\d\.\d{4} *') THEN try_strptime(trim(value), '%d.%m.%Y') IS NOT NULL
    END AS repairable
    FROM failed
)
SELECT
    column_name,
    regexp_replace(regexp_replace(value, '\pL+', 'a', 'g'), '[0-9]', '9', 'g') AS pattern,
    count(*) AS failed_rows,
    count(*) FILTER (repairable) AS repairable_rows,
    count(DISTINCT file_path) AS file_count,
    min(value) AS example_value
FROM tried
GROUP BY ALL
