WITH sizes AS (
    SELECT layout, count(DISTINCT line) AS lines
    FROM (SELECT line, ordered, unnest(['day', 'month', 'year']) AS layout FROM feed_rows)
    GROUP BY layout, date_trunc(layout, ordered)
)
SELECT
    layout,
    count(*) AS partitions,
    min(lines) AS min_lines,
    median(lines)::DOUBLE AS median_lines,
    max(lines) AS max_lines,
    max(lines) / sum(lines) AS largest_share
FROM sizes
GROUP BY layout
