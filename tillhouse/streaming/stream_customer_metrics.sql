SELECT
    customer_id, last_order_date,
    qty_orders_last_1m, qty_orders_last_6m, qty_orders_last_12m, qty_orders_all_time
FROM customer_table
