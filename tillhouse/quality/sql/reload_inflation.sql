SELECT order_month,
    count(*) FILTER (NOT is_current) AS stored_rows,
    (sum(net) FILTER (NOT is_current))::DECIMAL(18, 2) AS stored_revenue,
    count(*) FILTER (is_current) AS current_orders,
    coalesce(sum(net) FILTER (is_current), 0)::DECIMAL(18, 2) AS current_revenue,
    (stored_revenue - current_revenue)::DECIMAL(18, 2) AS excess_revenue,
    excess_revenue / nullif(current_revenue, 0) AS excess_share
FROM (
    SELECT order_month, net, false AS is_current FROM completed_rows
    UNION ALL
    SELECT order_month, net, true FROM current_sales
)
GROUP BY 1
