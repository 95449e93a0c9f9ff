SELECT product_id, min(product_name) AS product_name, min(category) AS category,
    sum(quantity)::BIGINT AS total_sold_quantity, total_revenue,
    count(DISTINCT order_id) AS total_orders, 0::DOUBLE AS avg_rating, 0::DOUBLE AS return_rate,
    abc_category, xyz_category
FROM loaded_lines
JOIN revenue_classes USING (product_id)
JOIN demand_classes USING (product_id)
GROUP BY ALL
