WITH received AS (
    SELECT
        strftime(ordered, '%Y-%m') AS order_yyyymm,
        count(*) AS raw_rows,
        count(DISTINCT line) AS bronze_rows,
        count(DISTINCT line) FILTER (bad) AS quarantine_rows
    FROM feed_rows
    GROUP BY ALL
),
typed AS (
    SELECT
        strftime(order_date, '%Y-%m') AS month,
        count(*) AS silver_rows,
        count(DISTINCT (order_id, order_date, customer_id, ship_date, ship_mode, city)) AS gold_rows,
        round(coalesce(sum(sales), 0), 4) AS revenue
    FROM silver_lines
    GROUP BY ALL
)
SELECT
    order_yyyymm, raw_rows, raw_rows - bronze_rows AS repeated_rows, bronze_rows, quarantine_rows,
    silver_rows, gold_rows, revenue
FROM received JOIN typed ON order_yyyymm IS NOT DISTINCT FROM month
