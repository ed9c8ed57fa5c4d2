SELECT
    order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
    city, postal_code, product_id, category, sub_category, product_name, sales,
    count(DISTINCT file_path) AS file_count, min(file_path) AS file_path
FROM (SELECT * FROM order_feed QUALIFY batch_no = max(batch_no) OVER (PARTITION BY file_path))
GROUP BY ALL
