SELECT
    customer_id,
    regexp_split_to_array(customer_name, '[ \t-\r]+')[1] AS customer_first_name,
    regexp_split_to_array(customer_name, '[ \t-\r]+')[2:][-1] AS customer_last_name,
    segment AS customer_segment,
    country,
    city,
    year(ordered)::INT AS order_year, month(ordered)::INT AS order_month, day(ordered)::INT AS order_day,
    count(DISTINCT order_id) FILTER (ordered BETWEEN as_of - INTERVAL 1 MONTH AND as_of) AS qty_orders_last_1m,
    count(DISTINCT order_id) FILTER (ordered BETWEEN as_of - INTERVAL 6 MONTH AND as_of) AS qty_orders_last_6m,
    count(DISTINCT order_id) FILTER (ordered BETWEEN as_of - INTERVAL 12 MONTH AND as_of) AS qty_orders_last_12m,
    count(DISTINCT order_id) AS qty_orders_all_time
FROM (SELECT *, max(ordered) OVER () AS as_of FROM checked_feed WHERE customer_id IS NOT NULL)
GROUP BY ALL
