SELECT
    order_quarter, order_day_of_week, order_is_month_start, order_is_month_end, order_is_workday,
    count(DISTINCT order_date) AS trading_days,
    count(DISTINCT order_id) AS orders,
    round(coalesce(sum(sales), 0), 4) AS revenue,
    revenue / trading_days AS revenue_per_day
FROM silver_table
WHERE order_date IS NOT NULL
GROUP BY order_quarter, order_day_of_week, order_is_month_start, order_is_month_end, order_is_workday
