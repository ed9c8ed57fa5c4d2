-- Every feed row with its parsed dates and amount, and which of them failed.
SELECT
    *,
    make_timestamp(epoch_us(landed_at)) AS landed,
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
FROM order_feed
