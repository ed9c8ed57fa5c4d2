SELECT
    order_id, order_date, shipment_date, shipment_mode, customer_id, customer_name, customer_segment, country,
    city, postal_code, product_id, category, sub_category, product_name, sales,
    days_to_ship, batch_no, nk
FROM silver_table
