WITH dated AS (
    SELECT DISTINCT customer_id, order_id, ordered
    FROM checked_feed
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL AND ordered IS NOT NULL
),
month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(ordered)), max(ordered), INTERVAL 1 MONTH))) AS as_of
    FROM dated
)
SELECT
    customer_id,
    as_of,
    count(DISTINCT order_id) FILTER (ordered BETWEEN as_of - INTERVAL 1 MONTH AND as_of) AS qty_orders_last_1m,
    count(DISTINCT order_id) FILTER (ordered BETWEEN as_of - INTERVAL 6 MONTH AND as_of) AS qty_orders_last_6m,
    count(DISTINCT order_id) FILTER (ordered BETWEEN as_of - INTERVAL 12 MONTH AND as_of) AS qty_orders_last_12m,
    count(DISTINCT order_id) AS qty_orders_to_date
FROM dated JOIN month_ends ON ordered <= as_of
GROUP BY customer_id, as_of
