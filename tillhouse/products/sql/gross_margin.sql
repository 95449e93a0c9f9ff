SELECT order_month AS sale_month,
    coalesce(p.category, 'unknown') AS category,
    coalesce(p.supplier, 'unknown') AS supplier,
    sum(total_price)::DECIMAL(18, 2) AS revenue,
    coalesce(sum(total_price) FILTER (unit_cost IS NULL), 0)::DECIMAL(18, 2) AS uncosted_revenue,
    coalesce(sum(quantity * unit_cost), 0)::DECIMAL(18, 2) AS cost,
    coalesce(sum(total_price - quantity * unit_cost), 0)::DECIMAL(18, 2) AS margin,
    margin / nullif(revenue - uncosted_revenue, 0) AS margin_rate
FROM current_lines l
ASOF LEFT JOIN raw_products p ON l.product_id = p.product_id AND l.order_date >= p.created_at
GROUP BY 1, 2, 3
