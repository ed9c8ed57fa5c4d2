SELECT
    path,
    batch_no,
    order_id,
    lower(trim(ship_mode, ' ')) AS ship_mode_norm,
    regexp_split_to_array(customer_name, '[ \t-\r]+')[1] AS customer_first_name,
    regexp_split_to_array(customer_name, '[ \t-\r]+')[2:][-1] AS customer_last_name,
    length(customer_name)::INT AS customer_name_len,
    CASE WHEN list_has_all(names, ['city', 'country']) THEN concat_ws(', ', city, country) END AS city_country
FROM csv_records
