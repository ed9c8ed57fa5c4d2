WITH stored AS (
    SELECT 'bronze' AS dataset, ordered AS order_date FROM feed_rows GROUP BY line, ordered
    UNION ALL SELECT 'quarantine', ordered FROM feed_rows WHERE bad GROUP BY line, ordered
    UNION ALL SELECT 'customer', NULL FROM order_feed WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT dataset, order_date, count(*) AS published_rows, count(*) AS disk_rows FROM stored GROUP BY ALL
