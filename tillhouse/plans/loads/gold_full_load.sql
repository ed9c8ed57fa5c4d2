SELECT
    dataset, order_id, order_date, customer_id, shipment_date, shipment_mode, city,
    qty_orders_last_1m, qty_orders_last_6m, qty_orders_last_12m, qty_orders_all_time, nk
FROM (
    SELECT 'sales' AS dataset, * FROM sales_table
    UNION ALL BY NAME
    SELECT 'customer' AS dataset, * FROM customer_table
)
