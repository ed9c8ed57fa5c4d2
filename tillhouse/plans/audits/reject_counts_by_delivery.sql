SELECT
    file_path,
    batch_no,
    count(*) AS total_rows,
    count(*) FILTER (bad_order_date) AS bad_order_date,
    count(*) FILTER (bad_ship_date) AS bad_ship_date,
    count(*) FILTER (bad_sales) AS bad_sales,
    count(*) FILTER (bad) AS bad_rows,
    bad_rows / total_rows AS bad_share,
    least(
        min(order_date) FILTER (bad_order_date), min(ship_date) FILTER (bad_ship_date), min(sales) FILTER (bad_sales)
    ) AS example_value
FROM checked_feed
GROUP BY file_path, batch_no
