WITH RECURSIVE held AS (
    SELECT DISTINCT file_path, min(file_path) OVER (PARTITION BY line) AS other FROM feed_rows
),
links AS (
    SELECT file_path, other FROM held UNION SELECT other, file_path FROM held
),
reached AS (
    SELECT file_path, file_path AS origin FROM links GROUP BY file_path HAVING file_path = min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (file_path) WHERE other > origin
)
SELECT file_path, min(origin) AS group_path, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY file_path
