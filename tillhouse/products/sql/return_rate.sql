WITH sold AS (
    SELECT order_id, product_id, sum(quantity) AS units
    FROM current_lines
    WHERE quantity > 0
    GROUP BY 1, 2
),
sent_back AS (
    SELECT order_id, product_id, sum(quantity) AS units_back
    FROM (SELECT DISTINCT * FROM order_returns)
    WHERE quantity > 0
    GROUP BY 1, 2
)
SELECT product_id, sum(units)::BIGINT AS sold_quantity,
    sum(least(units, coalesce(units_back, 0)))::BIGINT AS returned_quantity,
    returned_quantity / sold_quantity AS return_rate
FROM sold
LEFT JOIN sent_back USING (order_id, product_id)
GROUP BY 1
