WITH readings AS (
    SELECT file_path, batch_no, order_date, ordered, unnest([
        {'preference': 1, 'name': 'dd/MM/yyyy', 'shape': '../../....', 'day': try_strptime(order_date, '%d/%m/%Y')},
        {'preference': 2, 'name': 'MM/dd/yyyy', 'shape': '../../....', 'day': try_strptime(order_date, '%m/%d/%Y')},
        {'preference': 3, 'name': 'yyyy-MM-dd', 'shape': '....-..-..', 'day': try_strptime(order_date, '%Y-%m-%d')},
        {'preference': 4, 'name': 'dd.MM.yyyy', 'shape': '..\...\.....', 'day': try_strptime(order_date, '%d.%m.%Y')}
    ], recursive := true)
    FROM checked_feed
    WHERE trim(order_date, ' ') <> ''
),
fitted AS (
    SELECT
        *,
        day IS NOT NULL AND regexp_full_match(order_date, shape) AND NOT regexp_matches(order_date, '\s|0000') AS fits
    FROM readings
)
SELECT
    file_path,
    batch_no,
    count(*) AS dated_rows,
    CASE WHEN bool_or(fits) THEN name END AS date_format,
    count(*) FILTER (fits) AS matching_rows,
    count(*) FILTER (fits AND name = 'MM/dd/yyyy' AND day <> ordered) AS misread_rows
FROM fitted
GROUP BY file_path, batch_no, preference, name
QUALIFY row_number() OVER (PARTITION BY file_path, batch_no ORDER BY matching_rows DESC, preference) = 1
