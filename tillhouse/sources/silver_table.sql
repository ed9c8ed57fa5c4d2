-- The silver table of the whole feed. Keys spell amounts as the JVM does between 0.001 and ten million.
SELECT
    order_id, order_date::TIMESTAMP AS order_date, ship_date::TIMESTAMP AS shipment_date,
    ship_mode AS shipment_mode, customer_id, customer_name, segment AS customer_segment, country, city,
    postal_code, product_id, category, sub_category, product_name, sales,
    year(order_date)::INT AS order_year,
    quarter(order_date)::INT AS order_quarter,
    month(order_date)::INT AS order_month,
    day(order_date)::INT AS order_day,
    week(order_date)::INT AS order_weekofyear,
    dayofweek(order_date)::INT + 1 AS order_day_of_week_num,
    dayname(order_date) AS order_day_of_week,
    isodow(order_date) <= 5 AS order_is_workday,
    day(order_date) = 1 AS order_is_month_start,
    day(order_date + 1) = 1 AS order_is_month_end,
    strftime(order_date, '%Y-%m') AS order_yyyymm,
    year(ship_date)::INT AS ship_year,
    quarter(ship_date)::INT AS ship_quarter,
    month(ship_date)::INT AS ship_month,
    day(ship_date)::INT AS ship_day,
    week(ship_date)::INT AS ship_weekofyear,
    dayofweek(ship_date)::INT + 1 AS ship_day_of_week_num,
    dayname(ship_date) AS ship_day_of_week,
    isodow(ship_date) <= 5 AS ship_is_workday,
    day(ship_date) = 1 AS ship_is_month_start,
    day(ship_date + 1) = 1 AS ship_is_month_end,
    strftime(ship_date, '%Y-%m') AS ship_yyyymm,
    (ship_date - order_date)::INT AS days_to_ship,
    days_to_ship = 0 AS same_day_shipping,
    days_to_ship < 0 AS is_negative_leadtime,
    CASE WHEN days_to_ship <= 1 THEN 'express' WHEN days_to_ship <= 3 THEN 'standard'
        WHEN days_to_ship > 3 THEN 'slow' END AS ship_speed_bucket,
    lower(trim(ship_mode, ' ')) AS ship_mode_norm,
    regexp_split_to_array(customer_name, '[ \t-\r]+')[1] AS customer_first_name,
    regexp_split_to_array(customer_name, '[ \t-\r]+')[2:][-1] AS customer_last_name,
    length(customer_name)::INT AS customer_name_len,
    concat_ws(', ', city, country) AS city_country,
    batch_no,
    sha256(concat(
        '8:category' || strlen(category) || ':' || category,
        '4:city' || strlen(city) || ':' || city,
        '7:country' || strlen(country) || ':' || country,
        '11:customer_id' || strlen(customer_id) || ':' || customer_id,
        '13:customer_name' || strlen(customer_name) || ':' || customer_name,
        '10:order_date' || strlen(order_date::VARCHAR) || ':' || order_date::VARCHAR,
        '8:order_id' || strlen(order_id) || ':' || order_id,
        '11:postal_code' || strlen(postal_code) || ':' || postal_code,
        '10:product_id' || strlen(product_id) || ':' || product_id,
        '12:product_name' || strlen(product_name) || ':' || product_name,
        '5:sales' || strlen(sales_text) || ':' || sales_text,
        '7:segment' || strlen(segment) || ':' || segment,
        '9:ship_date' || strlen(ship_date::VARCHAR) || ':' || ship_date::VARCHAR,
        '9:ship_mode' || strlen(ship_mode) || ':' || ship_mode,
        '12:sub_category' || strlen(sub_category) || ':' || sub_category
    )) AS nk
FROM (SELECT *, sales::VARCHAR AS sales_text FROM silver_lines)
