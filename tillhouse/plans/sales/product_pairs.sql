WITH contents AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS product_orders
    FROM (SELECT DISTINCT order_id, product_id FROM order_feed)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS pair_orders,
    a.product_orders AS orders_a,
    b.product_orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (orders_a * orders_b) AS lift
FROM contents AS a JOIN contents AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING count(*) >= 3
