SELECT customer_id, first(category ORDER BY units DESC, category) AS favorite_category,
    max(units)::BIGINT AS category_quantity, sum(units)::BIGINT AS total_quantity
FROM (
    SELECT customer_id, category, sum(quantity) AS units
    FROM current_lines
    WHERE customer_id IS NOT NULL AND category <> ''
    GROUP BY 1, 2
)
GROUP BY 1
