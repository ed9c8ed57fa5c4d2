SELECT
    path,
    batch_no,
    if(row_number() OVER sightings = 1, 'new', 'changed') AS event,
    modified,
    size_bytes,
    lag(modified) OVER sightings AS previous_modified,
    lag(size_bytes) OVER sightings AS previous_size_bytes
FROM (
    SELECT DISTINCT path, batch_no, make_timestamp(epoch_us(modified)) AS modified, size_bytes
    FROM folder_listing
    WHERE NOT is_dir
)
WINDOW sightings AS (PARTITION BY path ORDER BY batch_no)
QUALIFY event = 'new' OR modified IS DISTINCT FROM previous_modified OR size_bytes IS DISTINCT FROM previous_size_bytes
