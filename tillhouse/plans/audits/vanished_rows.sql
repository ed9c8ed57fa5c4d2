WITH deliveries AS (
    SELECT file_path, batch_no, lag(batch_no) OVER (PARTITION BY file_path ORDER BY batch_no) AS previous_batch
    FROM (SELECT DISTINCT file_path, batch_no FROM order_feed)
)
SELECT DISTINCT
    deliveries.*,
    order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
    city, postal_code, product_id, category, sub_category, product_name, sales,
    EXISTS (
        SELECT 1 FROM feed_rows AS other WHERE other.line = held.line AND other.file_path <> held.file_path
    ) AS held_elsewhere
FROM deliveries
JOIN feed_rows AS held ON held.file_path = deliveries.file_path AND held.batch_no = previous_batch
WHERE NOT EXISTS (
    SELECT 1 FROM feed_rows AS resent
    WHERE resent.line = held.line AND resent.file_path = held.file_path AND resent.batch_no = deliveries.batch_no
)
