SELECT path, batch_no, make_timestamp(epoch_us(modified)) AS modified, size_bytes, data_written
FROM file_ledger
QUALIFY row_number() OVER (PARTITION BY path ORDER BY batch_no DESC) = 1
