WITH periods AS (
    SELECT
        *,
        unnest(['month', 'quarter', 'year', 'all']) AS level,
        unnest([
            strftime(order_date, '%Y-%m'), strftime(order_date, '%Y-Q') || quarter(order_date),
            strftime(order_date, '%Y'), 'all'
        ]) AS period
    FROM silver_lines
    WHERE order_date IS NOT NULL
)
SELECT
    category,
    level,
    period,
    count(*) AS line_count,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    round(coalesce(sum(sales), 0), 4) AS revenue
FROM periods
GROUP BY ALL
