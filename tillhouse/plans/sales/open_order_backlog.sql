WITH spans AS (
    SELECT min(ordered) AS placed, max(shipped) AS sent
    FROM checked_feed
    WHERE order_id IS NOT NULL
    GROUP BY order_id
    HAVING placed <= sent
),
calendar AS (
    SELECT unnest(generate_series(min(placed), max(sent), INTERVAL 1 DAY))::DATE AS calendar_date FROM spans
)
SELECT
    calendar_date,
    count(*) FILTER (placed = calendar_date) AS placed_orders,
    count(*) FILTER (sent = calendar_date) AS shipped_orders,
    count(*) FILTER (sent > calendar_date) AS open_orders
FROM calendar LEFT JOIN spans ON calendar_date BETWEEN placed AND sent
GROUP BY calendar_date
