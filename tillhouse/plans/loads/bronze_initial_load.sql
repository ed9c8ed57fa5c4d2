SELECT
    order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
    city, postal_code, product_id, category, sub_category, product_name, sales,
    quantity, discount, sales_channel,
    strftime(ordered, '%Y') AS order_year,
    strftime(ordered, '%m') AS order_month,
    strftime(ordered, '%d') AS order_day,
    min(path) AS file_path,
    nk
FROM csv_records
WHERE (path, batch_no) IN (SELECT path, max(batch_no) FROM landing_files GROUP BY path)
GROUP BY ALL
