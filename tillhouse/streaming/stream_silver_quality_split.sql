SELECT
    order_id, ordered::TIMESTAMP AS order_date, shipped::TIMESTAMP AS shipment_date, ship_mode AS shipment_mode,
    customer_id, customer_name, segment AS customer_segment, country, city, postal_code, product_id, category,
    sub_category, product_name, amount AS sales,
    (shipped - ordered)::INT AS days_to_ship,
    count(DISTINCT line) FILTER (bad) AS quarantined_lines
FROM feed_rows
GROUP BY ALL
