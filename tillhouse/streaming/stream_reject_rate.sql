SELECT
    (landed::DATE - days_back)::TIMESTAMP AS window_start,
    (landed::DATE - days_back + 7)::TIMESTAMP AS window_end,
    count(*) AS total_rows,
    count(*) FILTER (bad) AS bad_rows,
    count(*) FILTER (bad_order_date OR bad_ship_date) AS bad_date_rows,
    count(*) FILTER (bad_sales) AS bad_sales_rows,
    bad_rows / total_rows AS bad_share
FROM (SELECT *, unnest(range(7))::INT AS days_back FROM checked_feed)
GROUP BY window_start, window_end
