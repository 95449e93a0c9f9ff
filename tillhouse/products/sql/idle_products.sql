SELECT product_id, category, launch_date, last_sale_date,
    (DATE '2026-01-01' - coalesce(last_sale_date, launch_date))::INT AS idle_days,
    coalesce(units, 0)::BIGINT AS units_sold
FROM newest_products
LEFT JOIN (
    SELECT product_id, max(order_day) AS last_sale_date, sum(quantity) AS units
    FROM current_lines
    WHERE quantity > 0
    GROUP BY 1
) USING (product_id)
WHERE is_active AND (idle_days > 90 OR idle_days IS NULL)
