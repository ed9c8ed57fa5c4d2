WITH RECURSIVE marks AS (
    SELECT DISTINCT
        customer_id,
        regexp_replace(trim(lower(customer_name), ' '), ' +', ' ', 'g') AS name,
        trim(postal_code, ' ') AS place
    FROM order_feed
    WHERE customer_id IS NOT NULL
),
held AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY name, place) AS other
    FROM marks
    WHERE name <> '' AND place <> ''
),
links AS (
    SELECT customer_id, other FROM held UNION SELECT other, customer_id FROM held
),
reached AS (
    SELECT customer_id, customer_id AS origin FROM marks
    UNION
    SELECT other, origin FROM reached JOIN links USING (customer_id) WHERE other > origin
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
