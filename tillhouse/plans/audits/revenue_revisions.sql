SELECT
    strftime(order_date, '%Y-%m') AS order_yyyymm,
    batch_no,
    count(*) AS new_lines,
    round(sum(coalesce(sum(sales), 0)) OVER (runs ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 4)
        AS revenue_before,
    round(coalesce(sum(sales), 0), 4) AS revenue_change,
    round(sum(coalesce(sum(sales), 0)) OVER runs, 4) AS revenue_after
FROM silver_lines
WHERE order_date IS NOT NULL
GROUP BY order_yyyymm, batch_no
WINDOW runs AS (PARTITION BY order_yyyymm ORDER BY batch_no)
