WITH customers AS (
    SELECT
        customer_id,
        (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS orders,
        round(coalesce(sum(sales), 0), 4) AS revenue
    FROM silver_lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
