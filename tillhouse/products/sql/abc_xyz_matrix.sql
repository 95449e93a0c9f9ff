SELECT abc_category,
    count(*) FILTER (xyz_category = 'X') AS x_products,
    count(*) FILTER (xyz_category = 'Y') AS y_products,
    count(*) FILTER (xyz_category = 'Z') AS z_products,
    coalesce(sum(total_revenue) FILTER (xyz_category = 'X'), 0)::DECIMAL(18, 2) AS x_revenue,
    coalesce(sum(total_revenue) FILTER (xyz_category = 'Y'), 0)::DECIMAL(18, 2) AS y_revenue,
    coalesce(sum(total_revenue) FILTER (xyz_category = 'Z'), 0)::DECIMAL(18, 2) AS z_revenue
FROM revenue_classes
JOIN demand_classes USING (product_id)
RIGHT JOIN (VALUES ('A'), ('B'), ('C')) classes (abc_category) USING (abc_category)
GROUP BY 1
