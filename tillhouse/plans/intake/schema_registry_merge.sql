WITH run_columns AS (
    SELECT data_path, run_no, run_id, runs, unnest(fields) AS field
    FROM (SELECT *, count(*) OVER (PARTITION BY data_path) AS runs FROM run_schemas)
)
SELECT
    data_path,
    field.name AS column_name,
    array_to_string(list_sort(list(DISTINCT field.type)), ',') AS types_seen,
    CASE WHEN count(DISTINCT field.type) = 1 THEN types_seen
        WHEN types_seen = 'integer,long' THEN 'long' WHEN types_seen = 'double,float' THEN 'double' END AS merged_type,
    merged_type IS NULL AS conflict,
    arg_min(run_id, run_no) AS first_run_id,
    max(run_no) = max(runs) AS in_latest,
    bool_or(field.nullable IS TRUE) OR count(*) < max(runs) AS nullable
FROM run_columns
GROUP BY data_path, field.name
