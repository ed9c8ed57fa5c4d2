WITH files AS (
    SELECT split_part(path, '/', 1) AS folder, * FROM csv_headers
),
arrivals AS (
    SELECT split_part(path, '/', 1) AS folder, batch_no, nk, min(batch_no) OVER (PARTITION BY folder, nk) AS arrived
    FROM csv_records
),
runs AS (
    SELECT
        folder,
        batch_no,
        count(DISTINCT nk) AS incoming_rows,
        count(DISTINCT nk) FILTER (arrived = batch_no) AS new_rows
    FROM (SELECT DISTINCT folder, batch_no FROM files) LEFT JOIN arrivals USING (folder, batch_no)
    GROUP BY ALL
),
named AS (
    SELECT DISTINCT folder, batch_no, new_rows, unnest(names) AS name
    FROM files JOIN runs USING (folder, batch_no)
    WHERE NOT refused
),
evolving AS (
    SELECT now.folder, now.batch_no
    FROM named AS now ANTI JOIN named AS earlier
        ON earlier.folder = now.folder AND earlier.name = now.name
        AND earlier.batch_no < now.batch_no AND earlier.new_rows > 0
    WHERE now.name <> 'row_id'
)
SELECT *, CASE
    WHEN new_rows = 0 THEN 'skip'
    WHEN batch_no = min(batch_no) FILTER (new_rows > 0) OVER (PARTITION BY folder) THEN 'overwrite'
    WHEN (folder, batch_no) IN (SELECT folder, batch_no FROM evolving) THEN 'append_evolve'
    ELSE 'append'
END AS action
FROM runs
