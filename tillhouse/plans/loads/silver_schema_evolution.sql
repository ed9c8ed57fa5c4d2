WITH stored AS (
    SELECT texts, ordered, shipped, amount, min(batch_no) AS batch_no FROM csv_records GROUP BY ALL
),
filled AS (
    SELECT unnest(texts).key AS name, batch_no FROM stored
    UNION ALL SELECT 'order_date', batch_no FROM stored WHERE ordered IS NOT NULL
    UNION ALL SELECT 'shipment_date', batch_no FROM stored WHERE shipped IS NOT NULL
    UNION ALL SELECT 'sales', batch_no FROM stored WHERE amount IS NOT NULL
)
SELECT
    CASE name WHEN 'ship_mode' THEN 'shipment_mode' WHEN 'segment' THEN 'customer_segment' ELSE name END AS column_name,
    min(batch_no) AS first_batch,
    count(*) AS filled_rows,
    (SELECT count(*) FROM stored) - count(*) AS null_rows
FROM filled
GROUP BY name
