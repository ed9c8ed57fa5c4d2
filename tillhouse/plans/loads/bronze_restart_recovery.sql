WITH credited AS (
    SELECT path FROM csv_records QUALIFY row_number() OVER (PARTITION BY nk ORDER BY batch_no, path) = 1
)
SELECT
    path,
    make_timestamp(epoch_us(modified)) AS modified,
    size_bytes,
    NOT refused AS data_written,
    (SELECT count(*) FROM credited WHERE credited.path = landing_files.path) AS stored_rows
FROM landing_files JOIN csv_headers USING (path, batch_no)
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY path)
