SELECT
    order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
    city, postal_code, product_id, category, sub_category, product_name, sales,
    batch_no, min(batch_no) OVER (PARTITION BY order_id, product_id) AS first_batch
FROM order_feed
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id, product_id
    ORDER BY batch_no DESC, landed_at DESC, row_id DESC NULLS LAST, order_date DESC NULLS LAST,
        ship_date DESC NULLS LAST, ship_mode DESC NULLS LAST, customer_id DESC NULLS LAST,
        customer_name DESC NULLS LAST, segment DESC NULLS LAST, country DESC NULLS LAST, city DESC NULLS LAST,
        postal_code DESC NULLS LAST, category DESC NULLS LAST, sub_category DESC NULLS LAST,
        product_name DESC NULLS LAST, sales DESC NULLS LAST
) = 1
