SELECT
    order_id, order_date, customer_id, shipment_date, shipment_mode, city,
    customer_first_name, customer_last_name, customer_segment, country
FROM sales_table JOIN customer_table USING (customer_id)
