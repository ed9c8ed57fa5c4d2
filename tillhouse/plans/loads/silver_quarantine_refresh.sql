SELECT DISTINCT
    order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
    city, postal_code, product_id, category, sub_category, product_name, sales,
    concat_ws(
        ',', if(bad_order_date, 'order_date', NULL), if(bad_ship_date, 'ship_date', NULL), if(bad_sales, 'sales', NULL)
    ) AS bad_columns,
    year(ordered)::INT AS order_year, month(ordered)::INT AS order_month, day(ordered)::INT AS order_day
FROM checked_feed
WHERE bad
