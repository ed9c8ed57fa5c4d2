WITH lists AS (
    SELECT doc_path, CASE WHEN json_valid(body) THEN json_extract(body, '$.bronze_files_list[*]') END AS elements
    FROM ledger_documents
),
mentions AS (
    SELECT
        doc_path,
        element_no,
        generate_subscripts(json_keys(element), 1) AS key_no,
        unnest(json_keys(element)) AS path,
        unnest(json_extract(element, '$.*')) AS entry
    FROM (SELECT doc_path, unnest(elements) AS element, generate_subscripts(elements, 1) AS element_no FROM lists)
)
SELECT
    doc_path,
    path,
    CASE WHEN regexp_full_match(entry ->> 'modified', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
        THEN try_cast(entry ->> 'modified' AS TIMESTAMP) END AS modified,
    CASE WHEN regexp_full_match(entry ->> 'size_bytes', '\d+')
        THEN try_cast(entry ->> 'size_bytes' AS BIGINT) END AS size_bytes,
    json_extract(entry, '$.data_written')::VARCHAR IS NOT DISTINCT FROM 'true' AS data_written
FROM mentions
QUALIFY row_number() OVER (PARTITION BY doc_path, path ORDER BY element_no DESC, key_no DESC) = 1
