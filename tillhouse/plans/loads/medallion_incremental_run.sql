WITH arrivals AS (
    SELECT 'bronze' AS dataset, min(batch_no) AS arrived FROM csv_records GROUP BY nk
    UNION ALL SELECT 'silver', min(batch_no) FROM csv_records GROUP BY texts, ordered, shipped, amount
    UNION ALL SELECT 'quarantine', min(batch_no) FROM csv_records WHERE bad GROUP BY nk
    UNION ALL SELECT 'sales', min(batch_no) FROM csv_records
        GROUP BY order_id, ordered, customer_id, shipped, ship_mode, city
    UNION ALL SELECT 'customer', min(batch_no) FROM csv_records WHERE customer_id IS NOT NULL GROUP BY customer_id
),
runs AS (
    SELECT DISTINCT batch_no, unnest(['bronze', 'silver', 'quarantine', 'sales', 'customer']) AS dataset
    FROM landing_files
)
SELECT
    batch_no,
    dataset,
    count(*) FILTER (arrived <= batch_no) AS total_rows,
    count(*) FILTER (arrived = batch_no) AS rows_added
FROM runs LEFT JOIN arrivals USING (dataset)
GROUP BY ALL
