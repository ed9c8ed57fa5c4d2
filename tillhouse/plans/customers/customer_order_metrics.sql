SELECT * EXCLUDE (last_order_date, nk) FROM customer_table
