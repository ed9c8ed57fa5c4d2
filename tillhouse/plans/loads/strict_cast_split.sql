SELECT
    order_id, ordered::TIMESTAMP AS order_date, shipped::TIMESTAMP AS ship_date, ship_mode, customer_id,
    customer_name, segment, country, city, postal_code, product_id, category, sub_category, product_name,
    amount AS sales, count(DISTINCT line) AS line_count
FROM feed_rows
WHERE NOT bad
GROUP BY ALL
