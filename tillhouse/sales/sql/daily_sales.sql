SELECT order_day AS date,
    count(DISTINCT order_id) AS total_orders,
    sum(net)::DECIMAL(18, 2) AS total_revenue,
    count(DISTINCT customer_id) AS total_customers,
    (round((100 * sum(net))::BIGINT / count(*)) / 100)::DECIMAL(18, 2) AS avg_order_value,
    sum(units)::BIGINT AS total_items_sold
FROM sold_rows
GROUP BY 1
