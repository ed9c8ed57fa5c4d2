SELECT * EXCLUDE (last_order_date) FROM customer_table
