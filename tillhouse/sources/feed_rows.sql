-- Every feed row with its sale fields as one comparable value.
SELECT
    *,
    to_json([
        order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
        city, postal_code, product_id, category, sub_category, product_name, sales
    ])::VARCHAR AS line
FROM checked_feed
