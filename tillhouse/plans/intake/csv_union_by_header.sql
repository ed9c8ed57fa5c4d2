SELECT
    path, batch_no, row_id,
    order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
    city, postal_code, product_id, category, sub_category, product_name, sales,
    quantity, discount, sales_channel
FROM csv_records
