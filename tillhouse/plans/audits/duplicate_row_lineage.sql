SELECT
    order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
    city, postal_code, product_id, category, sub_category, product_name, sales,
    count(*) AS copies,
    count(DISTINCT file_path) AS file_count,
    count(DISTINCT batch_no) AS batch_count,
    min(landed) AS first_landed_at,
    max(landed) AS last_landed_at,
    first(file_path ORDER BY landed, file_path) AS first_file_path
FROM checked_feed
GROUP BY ALL
HAVING count(*) > 1
