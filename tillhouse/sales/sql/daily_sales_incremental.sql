SELECT order_day AS date,
    count(*) AS total_orders,
    sum(net)::DECIMAL(18, 2) AS total_revenue,
    count(DISTINCT customer_id) AS total_customers,
    (round((100 * sum(net))::BIGINT / count(*)) / 100)::DECIMAL(18, 2) AS avg_order_value,
    sum(units)::BIGINT AS total_items_sold
FROM current_sales
JOIN (SELECT order_id, sum(quantity) AS units FROM newest_items GROUP BY 1) USING (order_id)
GROUP BY 1
