SELECT
    order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country,
    city, postal_code, product_id, category, sub_category, product_name, sales,
    strftime(ordered, '%Y') AS order_year,
    strftime(ordered, '%m') AS order_month,
    strftime(ordered, '%d') AS order_day,
    min(file_path) AS file_path,
    sha256(concat(
        '8:category' || strlen(category) || ':' || category,
        '4:city' || strlen(city) || ':' || city,
        '7:country' || strlen(country) || ':' || country,
        '11:customer_id' || strlen(customer_id) || ':' || customer_id,
        '13:customer_name' || strlen(customer_name) || ':' || customer_name,
        '10:order_date' || strlen(order_date) || ':' || order_date,
        '8:order_id' || strlen(order_id) || ':' || order_id,
        '11:postal_code' || strlen(postal_code) || ':' || postal_code,
        '10:product_id' || strlen(product_id) || ':' || product_id,
        '12:product_name' || strlen(product_name) || ':' || product_name,
        '5:sales' || strlen(sales) || ':' || sales,
        '7:segment' || strlen(segment) || ':' || segment,
        '9:ship_date' || strlen(ship_date) || ':' || ship_date,
        '9:ship_mode' || strlen(ship_mode) || ':' || ship_mode,
        '12:sub_category' || strlen(sub_category) || ':' || sub_category
    )) AS nk
FROM checked_feed
GROUP BY ALL
