-- Every record of every accepted file: its values by name, its parsed values and its bronze key.
WITH entries AS (
    SELECT path, batch_no, names, list_sort(list_filter(
        list_transform(names, lambda name, place: {'key': name, 'value': fields[place]}),
        lambda cell: cell.value <> ''
    )) AS filled
    FROM csv_lines JOIN csv_headers USING (path, batch_no)
    WHERE line_no > 1 AND NOT refused
),
named AS (
    SELECT
        *,
        map_from_entries(filled) AS cells,
        cells['row_id'] AS row_id,
        cells['order_id'] AS order_id,
        cells['order_date'] AS order_date,
        cells['ship_date'] AS ship_date,
        cells['ship_mode'] AS ship_mode,
        cells['customer_id'] AS customer_id,
        cells['customer_name'] AS customer_name,
        cells['segment'] AS segment,
        cells['country'] AS country,
        cells['city'] AS city,
        cells['postal_code'] AS postal_code,
        cells['product_id'] AS product_id,
        cells['category'] AS category,
        cells['sub_category'] AS sub_category,
        cells['product_name'] AS product_name,
        cells['sales'] AS sales,
        cells['quantity'] AS quantity,
        cells['discount'] AS discount,
        cells['sales_channel'] AS sales_channel,
        sha256(coalesce(array_to_string(list_transform(
            list_filter(filled, lambda cell: cell.key <> 'row_id'),
            lambda cell: length(cell.key) || ':' || cell.key || strlen(cell.value) || ':' || cell.value
        ), ''), '')) AS nk
    FROM entries
)
SELECT
    *,
    list_filter(filled, lambda cell: cell.key NOT IN ('row_id', 'order_date', 'ship_date', 'sales')) AS texts,
    CASE WHEN regexp_full_match(order_date, '\d\d/\d\d/\d{4}') AND order_date NOT LIKE '%0000'
        THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS ordered,
    CASE WHEN regexp_full_match(ship_date, '\d\d/\d\d/\d{4}') AND ship_date NOT LIKE '%0000'
        THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS shipped,
    CASE WHEN regexp_full_match(sales, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(sales AS DOUBLE)) THEN try_cast(sales AS DOUBLE) + 0.0 END AS amount,
    ordered IS NULL AND coalesce(trim(order_date, ' '), '') <> '' AS bad_order_date,
    shipped IS NULL AND coalesce(trim(ship_date, ' '), '') <> '' AS bad_ship_date,
    amount IS NULL AND coalesce(trim(sales, ' '), '') <> '' AS bad_sales,
    bad_order_date OR bad_ship_date OR bad_sales AS bad
FROM named
