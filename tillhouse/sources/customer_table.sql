-- The gold customer table of the whole feed, with each customer's last order date.
WITH known AS (
    SELECT *, max(ordered) OVER () AS as_of FROM checked_feed WHERE customer_id IS NOT NULL
),
profiles AS (
    SELECT
        customer_id,
        regexp_split_to_array(customer_name, '[ \t-\r]+')[1] AS customer_first_name,
        regexp_split_to_array(customer_name, '[ \t-\r]+')[2:][-1] AS customer_last_name,
        segment AS customer_segment,
        country,
        ordered AS last_order_date
    FROM known
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY ordered DESC NULLS LAST, customer_name DESC NULLS LAST, segment DESC NULLS LAST,
            country DESC NULLS LAST
    ) = 1
),
counts AS (
    SELECT
        customer_id,
        count(DISTINCT order_id) FILTER (ordered BETWEEN as_of - INTERVAL 1 MONTH AND as_of) AS qty_orders_last_1m,
        count(DISTINCT order_id) FILTER (ordered BETWEEN as_of - INTERVAL 6 MONTH AND as_of) AS qty_orders_last_6m,
        count(DISTINCT order_id) FILTER (ordered BETWEEN as_of - INTERVAL 12 MONTH AND as_of) AS qty_orders_last_12m,
        count(DISTINCT order_id) AS qty_orders_all_time
    FROM known
    GROUP BY customer_id
)
SELECT
    *,
    sha256(concat(
        '7:country' || strlen(country) || ':' || country,
        '19:customer_first_name' || strlen(customer_first_name) || ':' || customer_first_name,
        '11:customer_id' || strlen(customer_id) || ':' || customer_id,
        '18:customer_last_name' || strlen(customer_last_name) || ':' || customer_last_name,
        '16:customer_segment' || strlen(customer_segment) || ':' || customer_segment,
        '19:qty_orders_all_time' || strlen(qty_orders_all_time::VARCHAR) || ':' || qty_orders_all_time::VARCHAR,
        '19:qty_orders_last_12m' || strlen(qty_orders_last_12m::VARCHAR) || ':' || qty_orders_last_12m::VARCHAR,
        '18:qty_orders_last_1m' || strlen(qty_orders_last_1m::VARCHAR) || ':' || qty_orders_last_1m::VARCHAR,
        '18:qty_orders_last_6m' || strlen(qty_orders_last_6m::VARCHAR) || ':' || qty_orders_last_6m::VARCHAR
    )) AS nk
FROM profiles JOIN counts USING (customer_id)
