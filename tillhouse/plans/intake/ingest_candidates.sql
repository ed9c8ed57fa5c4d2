SELECT
    listed.batch_no,
    listed.path,
    CASE
        WHEN noted.path IS NULL THEN 'new'
        WHEN listed.modified IS DISTINCT FROM noted.modified
            OR listed.size_bytes IS DISTINCT FROM noted.size_bytes THEN 'changed'
        WHEN noted.data_written IS NOT TRUE THEN 'unwritten'
    END AS reason,
    make_timestamp(epoch_us(listed.modified)) AS modified,
    listed.size_bytes
FROM (SELECT DISTINCT * FROM folder_listing WHERE NOT is_dir) AS listed
ASOF LEFT JOIN file_ledger AS noted ON listed.path = noted.path AND listed.batch_no > noted.batch_no
WHERE reason IS NOT NULL
