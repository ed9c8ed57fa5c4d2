WITH stored AS (
    SELECT 'sales' AS dataset, order_year, order_month, order_day, batch_no AS since FROM sales_table
    UNION ALL
    SELECT 'customer', NULL, NULL, NULL, min(batch_no) FROM order_feed WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT
    batch_no, dataset, order_year, order_month, order_day,
    count(*) AS row_count, count(*) FILTER (since = batch_no) AS rows_added
FROM stored JOIN (SELECT DISTINCT batch_no FROM order_feed) ON since <= batch_no
GROUP BY ALL
