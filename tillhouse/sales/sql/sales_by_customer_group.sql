SELECT country, is_premium, (floor(age / 10) * 10)::INT AS age_band,
    count(*) AS order_count,
    count(DISTINCT s.customer_id) AS customer_count,
    sum(net)::DECIMAL(18, 2) AS net_revenue
FROM current_sales s
ASOF LEFT JOIN raw_customers c ON s.customer_id = c.customer_id AND s.order_date >= c.created_at
GROUP BY 1, 2, 3
