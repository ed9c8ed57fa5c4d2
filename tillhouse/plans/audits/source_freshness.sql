WITH pauses AS (
    SELECT *, day - lag(day) OVER (PARTITION BY store ORDER BY day) AS pause, max(day) OVER () AS today
    FROM (SELECT DISTINCT split_part(file_path, '/', 1) AS store, landed::DATE AS day FROM checked_feed)
)
SELECT
    store,
    count(*) AS delivery_days,
    max(day) AS last_delivery,
    median(pause)::DOUBLE AS usual_pause_days,
    (today - last_delivery)::INT AS silent_days,
    coalesce(silent_days > 3 * usual_pause_days, false) AS is_overdue
FROM pauses
GROUP BY store, today
