SELECT
    batch_no,
    column_name,
    count(*) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(value, ' ') <> '') AS non_empty_rows,
    count(*) FILTER (trim(value, ' ') NOT IN ('', value)) AS padded_rows,
    max(length(value))::INT AS max_length
FROM order_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
    city, postal_code, product_id, category, sub_category, product_name, sales
))
GROUP BY ALL
