SELECT
    order_date,
    country,
    count(*) AS line_count,
    count(DISTINCT order_id) AS orders,
    round(coalesce(sum(sales), 0), 4) AS revenue
FROM silver_lines
WHERE order_date IS NOT NULL
GROUP BY ALL
