WITH lines AS (
    SELECT
        line,
        sha256(concat_ws(
            '||', order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
            city, postal_code, product_id, category, sub_category, product_name, sales
        )) AS nk,
        min(batch_no) AS arrived
    FROM feed_rows
    GROUP BY ALL
)
SELECT nk, count(*) AS line_count, first_batch, count(*) FILTER (arrived > first_batch) AS lost_lines
FROM (SELECT *, min(arrived) OVER (PARTITION BY nk) AS first_batch FROM lines)
GROUP BY nk, first_batch
HAVING count(*) > 1
