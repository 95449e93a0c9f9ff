WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS address
    FROM raw_customers
    WHERE contains(email, '@')
),
stars AS (SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY address) AS b FROM uses),
links AS (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
reached (customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM raw_customers
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY 1
