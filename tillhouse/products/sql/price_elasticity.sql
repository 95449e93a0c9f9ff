SELECT catalog_category AS category, count(DISTINCT product_id) AS product_count,
    count(*) AS line_count, sum(x * y) / sum(x * x) AS elasticity
FROM (
    SELECT catalog_category, product_id,
        ln(unit_price) - avg(ln(unit_price)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y
    FROM current_lines
    WHERE quantity > 0 AND unit_price > 0
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY count(DISTINCT unit_price) OVER product > 1
)
GROUP BY 1
