WITH days AS (
    SELECT category, order_date AS day, count(DISTINCT order_id) AS day_orders, sum(sales) AS total
    FROM silver_lines
    WHERE category IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT category, unnest(
        (SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM days)
    )::DATE AS order_date
    FROM (SELECT DISTINCT category FROM days)
)
SELECT
    calendar.category,
    order_date,
    coalesce(max(day_orders) FILTER (day = order_date), 0) AS orders,
    round(coalesce(sum(total) FILTER (day = order_date), 0), 4) AS revenue,
    round(coalesce(sum(total) FILTER (day > order_date - 7), 0), 4) AS revenue_7d,
    round(coalesce(sum(total) FILTER (day > order_date - 28), 0), 4) AS revenue_28d,
    round(coalesce(sum(total) FILTER (year(day) = year(order_date)), 0), 4) AS revenue_ytd
FROM calendar LEFT JOIN days ON days.category = calendar.category AND day BETWEEN order_date - 366 AND order_date
GROUP BY ALL
