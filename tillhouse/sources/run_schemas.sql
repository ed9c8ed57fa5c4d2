-- The successful runs that have a readable schema, numbered in order within their table.
SELECT *, row_number() OVER (PARTITION BY data_path ORDER BY execution_time, run_id) AS run_no
FROM (
    SELECT DISTINCT run_id, data_path, execution_time, CASE WHEN json_valid(schema_json) THEN from_json(
        schema_json, '{"fields": [{"name": "VARCHAR", "type": "VARCHAR", "nullable": "BOOLEAN"}]}'
    ).fields END AS fields
    FROM run_manifests
    WHERE data_written
)
WHERE fields IS NOT NULL
