SELECT * EXCLUDE (batch_no) FROM sales_table
