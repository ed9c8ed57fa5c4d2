WITH listed AS (
    SELECT DISTINCT * FROM folder_listing
    WHERE NOT is_dir AND batch_no = (SELECT max(batch_no) FROM folder_listing)
),
noted AS (
    SELECT * FROM file_ledger QUALIFY row_number() OVER (PARTITION BY path ORDER BY batch_no DESC) = 1
),
judged AS (
    SELECT path, listed.modified, listed.size_bytes, CASE
        WHEN listed.batch_no IS NULL THEN 'missing'
        WHEN noted.data_written AND listed.modified IS NOT DISTINCT FROM noted.modified
            AND listed.size_bytes IS NOT DISTINCT FROM noted.size_bytes THEN 'current'
        ELSE 'pending'
    END AS state
    FROM listed FULL JOIN noted USING (path)
)
SELECT
    split_part(path, '/', 1) AS folder,
    count(*) FILTER (state = 'current') AS current_files,
    count(*) FILTER (state = 'pending') AS pending_files,
    coalesce(sum(size_bytes) FILTER (state = 'pending'), 0)::BIGINT AS pending_bytes,
    count(*) FILTER (state = 'missing') AS missing_files,
    make_timestamp(epoch_us(min(modified) FILTER (state = 'pending'))) AS oldest_pending
FROM judged
GROUP BY folder
