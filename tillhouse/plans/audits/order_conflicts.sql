SELECT
    order_id,
    count(*) AS version_count,
    concat_ws(
        ',',
        if(count(DISTINCT [ordered]) > 1, 'order_date', NULL),
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [shipped]) > 1, 'ship_date', NULL),
        if(count(DISTINCT [ship_mode]) > 1, 'ship_mode', NULL),
        if(count(DISTINCT [city]) > 1, 'city', NULL)
    ) AS conflicting_columns,
    min(ordered) AS first_order_date,
    max(ordered) AS last_order_date
FROM (SELECT DISTINCT order_id, ordered, customer_id, shipped, ship_mode, city FROM checked_feed)
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
