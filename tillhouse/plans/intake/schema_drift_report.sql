WITH run_columns AS (
    SELECT data_path, run_no, run_id, unnest(fields, recursive := true) FROM run_schemas
)
SELECT
    now.run_id,
    now.name AS column_name,
    now.data_path,
    earlier.run_id AS previous_run_id,
    if(old.name IS NULL, 'added', 'retyped') AS change,
    old.type AS old_type,
    now.type AS new_type
FROM run_columns AS now
JOIN run_schemas AS earlier ON earlier.data_path = now.data_path AND earlier.run_no = now.run_no - 1
LEFT JOIN run_columns AS old ON old.run_id = earlier.run_id AND old.name = now.name
WHERE old.name IS NULL OR old.type <> now.type
