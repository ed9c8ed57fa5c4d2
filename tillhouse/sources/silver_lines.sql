-- The distinct typed lines, each with the first batch that had it.
SELECT
    order_id, ordered AS order_date, shipped AS ship_date, ship_mode, customer_id, customer_name, segment,
    country, city, postal_code, product_id, category, sub_category, product_name, amount AS sales,
    min(batch_no) AS batch_no
FROM checked_feed
GROUP BY ALL
