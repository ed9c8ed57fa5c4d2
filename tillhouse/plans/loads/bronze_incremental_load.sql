SELECT
    order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
    city, postal_code, product_id, category, sub_category, product_name, sales,
    quantity, discount, sales_channel, batch_no, path AS file_path, nk
FROM csv_records
QUALIFY row_number() OVER (PARTITION BY nk ORDER BY batch_no, path) = 1
