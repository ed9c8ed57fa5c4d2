SELECT
    order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
    city, postal_code, product_id, category, sub_category, product_name, sales,
    count(*) AS incoming_copies
FROM order_feed
GROUP BY ALL
HAVING min(batch_no) = (SELECT max(batch_no) FROM order_feed)
