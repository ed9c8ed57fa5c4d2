-- The gold sales table of the whole feed.
SELECT
    *,
    sha256(concat(
        '4:city' || strlen(city) || ':' || city,
        '11:customer_id' || strlen(customer_id) || ':' || customer_id,
        '10:order_date' || strlen(epoch_us(order_date)::VARCHAR) || ':' || epoch_us(order_date)::VARCHAR,
        '8:order_id' || strlen(order_id) || ':' || order_id,
        '13:shipment_date' || strlen(epoch_us(shipment_date)::VARCHAR) || ':' || epoch_us(shipment_date)::VARCHAR,
        '13:shipment_mode' || strlen(shipment_mode) || ':' || shipment_mode
    )) AS nk
FROM (
    SELECT
        order_id, ordered::TIMESTAMP AS order_date, customer_id, shipped::TIMESTAMP AS shipment_date,
        ship_mode AS shipment_mode, city,
        year(ordered)::INT AS order_year, month(ordered)::INT AS order_month, day(ordered)::INT AS order_day,
        min(batch_no) AS batch_no
    FROM checked_feed
    GROUP BY ALL
)
