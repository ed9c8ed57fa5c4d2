WITH shipments AS (
    SELECT DISTINCT
        order_id, ordered, (shipped - ordered)::INT AS days, lower(trim(ship_mode, ' ')) AS ship_mode_norm, country
    FROM checked_feed
    WHERE ordered IS NOT NULL AND shipped IS NOT NULL
)
SELECT
    ship_mode_norm,
    country,
    strftime(ordered, '%Y-%m') AS order_yyyymm,
    count(*) AS shipments,
    count(*) FILTER (days <= 1) AS express,
    count(*) FILTER (days IN (2, 3)) AS standard,
    count(*) FILTER (days > 3) AS slow,
    count(*) FILTER (days = 0) AS same_day,
    count(*) FILTER (days < 0) AS negative,
    avg(days) FILTER (days >= 0) AS mean_days,
    list_sort(list(days) FILTER (days >= 0))[(count(*) FILTER (days >= 0) + 1) // 2] AS median_days,
    list_sort(list(days) FILTER (days >= 0))[(count(*) FILTER (days >= 0) * 9 + 9) // 10] AS p90_days
FROM shipments
GROUP BY ALL
