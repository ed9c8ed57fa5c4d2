SELECT
    path,
    batch_no,
    CASE WHEN header IS NULL THEN 'empty' WHEN refused THEN 'refused'
        WHEN count(fields) = 0 THEN 'header_only' ELSE 'ok' END AS status,
    coalesce(len(header), 0)::INT AS header_fields,
    count(fields) AS records,
    count(*) FILTER (len(fields) < len(header)) AS short_records,
    count(*) FILTER (len(fields) > len(header)) AS long_records,
    count(*) FILTER (fields = header) AS repeated_headers,
    coalesce(array_to_string(list_filter(
        ['order_id', 'order_date', 'ship_date', 'ship_mode', 'customer_id', 'customer_name', 'segment',
            'country', 'city', 'sales'],
        lambda name: NOT list_contains(coalesce(names, []), name)
    ), ','), '') AS missing_columns
FROM csv_headers LEFT JOIN (SELECT * FROM csv_lines WHERE line_no > 1) USING (path, batch_no)
GROUP BY path, batch_no, header, names, refused
