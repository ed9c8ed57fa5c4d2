WITH months AS (
    SELECT
        country,
        segment,
        to_json([country, segment]) AS market,
        date_trunc('month', order_date) AS month,
        round(coalesce(sum(sales), 0), 4) AS revenue
    FROM silver_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    now.country,
    now.segment,
    strftime(now.month, '%Y-%m') AS order_yyyymm,
    now.revenue,
    month_ago.revenue AS previous_month_revenue,
    year_ago.revenue AS previous_year_revenue,
    CASE WHEN year_ago.revenue > 0 THEN now.revenue / year_ago.revenue END AS year_ratio
FROM months AS now
LEFT JOIN months AS month_ago ON month_ago.market = now.market AND month_ago.month = now.month - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago ON year_ago.market = now.market AND year_ago.month = now.month - INTERVAL 12 MONTH
