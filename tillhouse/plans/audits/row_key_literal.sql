SELECT DISTINCT
    order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
    city, postal_code, product_id, category, sub_category, product_name, sales,
    sha256(concat_ws(
        '||', order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
        city, postal_code, product_id, category, sub_category, product_name, sales
    )) AS nk
FROM order_feed
