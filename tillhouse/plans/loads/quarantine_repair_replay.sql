WITH failing AS (
    SELECT DISTINCT
        order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
        city, postal_code, product_id, category, sub_category, product_name, sales
    FROM checked_feed
    WHERE bad
),
dates AS (
    SELECT text, CASE
        WHEN text LIKE '%0000%' THEN NULL
        WHEN regexp_full_match(text, ' *\d\d?/\d\d?/\d{4} *') THEN try_strptime(trim(text), '%d/%m/%Y')
        WHEN regexp_full_match(text, ' *\d{4}-\d\d-\d\d *') THEN try_strptime(trim(text), '%Y-%m-%d')
        WHEN regexp_full_match(text, ' *\d\d\.\d\d\.\d{4} *') THEN try_strptime(trim(text), '%d.%m.%Y')
    END::DATE AS value
    FROM (SELECT order_date AS text FROM failing UNION SELECT ship_date FROM failing)
),
plain_amounts AS (
    -- One comma that is not a thousands separator is enough to leave the text unreadable.
    SELECT DISTINCT sales AS text, replace(regexp_replace(trim(sales, ' '), '^\$', ''), ',', '') AS plain
    FROM failing
    WHERE NOT regexp_matches(sales, '(^|\D),|,\d{0,2}(\D|$)|,\d{4}')
),
amounts AS (
    SELECT text, try_cast(plain AS DOUBLE) AS value
    FROM plain_amounts
    WHERE regexp_full_match(plain, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(value)
)
SELECT
    failing.*,
    ordered.value AS order_date_value,
    shipped.value AS ship_date_value,
    amounts.value AS sales_value,
    (ordered.value IS NOT NULL OR coalesce(trim(order_date, ' '), '') = '')
        AND (shipped.value IS NOT NULL OR coalesce(trim(ship_date, ' '), '') = '')
        AND (amounts.value IS NOT NULL OR coalesce(trim(sales, ' '), '') = '') AS released
FROM failing
LEFT JOIN dates AS ordered ON order_date = ordered.text
LEFT JOIN dates AS shipped ON ship_date = shipped.text
LEFT JOIN amounts ON sales = amounts.text
