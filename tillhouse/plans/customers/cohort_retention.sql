WITH visits AS (
    SELECT customer_id, ordered, date_trunc('month', min(ordered) OVER (PARTITION BY customer_id)) AS joined
    FROM checked_feed
    WHERE customer_id IS NOT NULL AND ordered IS NOT NULL
),
grid AS (
    SELECT
        joined,
        count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(0, date_diff('month', joined, (SELECT max(ordered) FROM visits))))::INT AS months_since
    FROM visits
    GROUP BY joined
)
SELECT
    strftime(grid.joined, '%Y-%m') AS cohort,
    months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention
FROM grid
LEFT JOIN visits ON visits.joined = grid.joined AND date_diff('month', visits.joined, ordered) = months_since
GROUP BY grid.joined, months_since, cohort_size
