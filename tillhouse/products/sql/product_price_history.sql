WITH changes AS (
    SELECT *
    FROM (SELECT DISTINCT product_id, created_at, unit_price, unit_cost FROM raw_products)
    WINDOW history AS (PARTITION BY product_id ORDER BY created_at)
    QUALIFY row_number() OVER history = 1
        OR unit_price IS DISTINCT FROM lag(unit_price) OVER history
        OR unit_cost IS DISTINCT FROM lag(unit_cost) OVER history
)
SELECT product_id, created_at AS valid_from,
    lead(created_at) OVER (PARTITION BY product_id ORDER BY created_at) AS valid_to,
    unit_price, unit_cost, valid_to IS NULL AS is_current
FROM changes
