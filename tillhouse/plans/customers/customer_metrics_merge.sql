WITH so_far AS (
    SELECT runs.batch_no, customer_id, order_id, ordered, max(ordered) OVER (PARTITION BY runs.batch_no) AS as_of
    FROM (SELECT DISTINCT batch_no FROM order_feed) AS runs
    JOIN checked_feed ON checked_feed.batch_no <= runs.batch_no
    WHERE customer_id IS NOT NULL
),
counts AS (
    SELECT
        batch_no,
        customer_id,
        count(DISTINCT order_id) FILTER (ordered BETWEEN as_of - INTERVAL 1 MONTH AND as_of) AS qty_orders_last_1m,
        count(DISTINCT order_id) FILTER (ordered BETWEEN as_of - INTERVAL 6 MONTH AND as_of) AS qty_orders_last_6m,
        count(DISTINCT order_id) FILTER (ordered BETWEEN as_of - INTERVAL 12 MONTH AND as_of) AS qty_orders_last_12m,
        count(DISTINCT order_id) AS qty_orders_all_time,
        [qty_orders_last_1m, qty_orders_last_6m, qty_orders_last_12m, qty_orders_all_time] AS figures
    FROM so_far
    GROUP BY batch_no, customer_id
)
SELECT
    batch_no, customer_id, if(earlier IS NULL, 'insert', 'update') AS change,
    qty_orders_last_1m, qty_orders_last_6m, qty_orders_last_12m, qty_orders_all_time
FROM (SELECT *, lag(figures) OVER (PARTITION BY customer_id ORDER BY batch_no) AS earlier FROM counts)
WHERE figures IS DISTINCT FROM earlier
