SELECT
    customer_id,
    count(DISTINCT order_id) FILTER (ordered BETWEEN as_of - INTERVAL 1 MONTH AND as_of) AS qty_orders_last_1m,
    count(DISTINCT order_id) FILTER (ordered BETWEEN as_of - INTERVAL 6 MONTH AND as_of) AS qty_orders_last_6m,
    count(DISTINCT order_id) FILTER (ordered BETWEEN as_of - INTERVAL 12 MONTH AND as_of) AS qty_orders_last_12m,
    count(DISTINCT order_id) AS qty_orders_all_time
FROM (SELECT *, DATE '2018-12-30' AS as_of FROM checked_feed WHERE customer_id IS NOT NULL)
GROUP BY customer_id
