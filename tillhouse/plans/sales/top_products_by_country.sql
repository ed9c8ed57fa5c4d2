WITH products AS (
    SELECT
        country,
        year(order_date)::INT AS order_year,
        product_id,
        round(coalesce(sum(sales), 0), 4) AS revenue,
        count(DISTINCT order_id) AS orders
    FROM silver_lines
    WHERE order_date IS NOT NULL AND country IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    country,
    order_year,
    (row_number() OVER (PARTITION BY country, order_year ORDER BY revenue DESC, product_id))::INT AS product_rank,
    product_id,
    revenue,
    orders
FROM products
QUALIFY product_rank <= 10
