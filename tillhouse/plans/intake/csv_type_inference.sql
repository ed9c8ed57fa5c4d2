WITH cells AS (
    SELECT path, batch_no, line_no, fields, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM csv_lines JOIN csv_headers USING (path, batch_no)
    WHERE NOT refused
),
filled AS (
    SELECT *, CASE WHEN line_no > 1 THEN nullif(trim(fields[place], ' '), '') END AS value FROM cells
)
SELECT
    path,
    batch_no,
    column_name,
    place::INT AS position,
    count(value) AS value_count,
    CASE
        WHEN bool_and(regexp_full_match(value, '[+-]?\d+')) AND count(try_cast(value AS INT)) = count(value)
            THEN 'integer'
        WHEN bool_and(regexp_full_match(value, '[+-]?\d+')) AND count(try_cast(value AS BIGINT)) = count(value)
            THEN 'long'
        WHEN bool_and(regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM filled
GROUP BY path, batch_no, column_name, place
