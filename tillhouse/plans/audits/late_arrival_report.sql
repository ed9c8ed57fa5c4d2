WITH lines AS (
    SELECT * FROM feed_rows
    WHERE ordered IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY batch_no, landed) = 1
)
SELECT
    batch_no,
    ordered AS order_date,
    count(*) AS new_lines,
    coalesce(sum(count(*)) OVER earlier, 0)::BIGINT AS stored_before,
    count(*) OVER earlier > 0 AS reopened,
    max(landed::DATE - ordered)::INT AS max_days_late
FROM lines
GROUP BY batch_no, ordered
WINDOW earlier AS (PARTITION BY ordered ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
