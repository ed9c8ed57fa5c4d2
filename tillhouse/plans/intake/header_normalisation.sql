WITH spellings AS (
    SELECT DISTINCT path, batch_no, names, unnest(header) AS raw_name, unnest(names) AS column_name
    FROM csv_headers
)
SELECT
    raw_name,
    column_name,
    count(*) AS file_count,
    count(*) FILTER (len(list_filter(names, lambda name: name = column_name)) > 1) AS colliding_files,
    min(batch_no) AS first_batch,
    column_name <> 'row_id' AS in_row_key
FROM spellings
GROUP BY raw_name, column_name
