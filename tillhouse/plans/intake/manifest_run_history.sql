SELECT
    run_id,
    data_path,
    make_timestamp(epoch_us(execution_time)) AS execution_time,
    total_rows_written - lag(total_rows_written, 1, 0) OVER in_order AS rows_added,
    lead(run_id) OVER in_order IS NULL AS is_current,
    CASE WHEN json_valid(schema_json)
        THEN total_columns_written = len(from_json(schema_json, '{"fields": ["JSON"]}').fields) END AS columns_match
FROM (SELECT DISTINCT * FROM run_manifests WHERE data_written AND total_rows_written IS NOT NULL)
WINDOW in_order AS (PARTITION BY data_path ORDER BY execution_time, run_id)
