WITH typed AS (
    SELECT
        *,
        list_filter(texts, lambda cell: cell.key NOT IN ('quantity', 'discount')) AS untyped,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?\d+ *') THEN try_cast(quantity AS INT) END AS units,
        CASE WHEN regexp_full_match(discount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(discount AS DOUBLE)) THEN try_cast(discount AS DOUBLE) + 0.0 END AS rebate,
        bad_order_date OR bad_ship_date OR bad_sales
            OR units IS NULL AND trim(quantity, ' ') <> '' OR rebate IS NULL AND trim(discount, ' ') <> '' AS failed
    FROM csv_records
),
lines AS (
    SELECT
        order_id, ordered::TIMESTAMP AS order_date, shipped::TIMESTAMP AS shipment_date, ship_mode AS shipment_mode,
        customer_id, customer_name, segment AS customer_segment, country, city, postal_code, product_id, category,
        sub_category, product_name, amount AS sales, units AS quantity, rebate AS discount, sales_channel, untyped,
        min(batch_no) AS batch_no, count(DISTINCT nk) FILTER (failed) AS quarantined_lines
    FROM typed
    GROUP BY ALL
)
SELECT * EXCLUDE (untyped) FROM lines
