WITH days AS (
    SELECT customer_id, ordered, customer_name, segment, country, to_json([customer_name, segment, country]) AS state
    FROM checked_feed
    WHERE customer_id IS NOT NULL AND ordered IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, ordered
        ORDER BY customer_name DESC NULLS LAST, segment DESC NULLS LAST, country DESC NULLS LAST
    ) = 1
),
starts AS (
    SELECT * FROM days QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY ordered)
)
SELECT
    customer_id,
    (row_number() OVER by_day)::INT AS version,
    customer_name,
    segment,
    country,
    ordered AS valid_from,
    lead(ordered) OVER by_day AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW by_day AS (PARTITION BY customer_id ORDER BY ordered)
