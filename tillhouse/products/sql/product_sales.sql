SELECT product_id, sum(quantity)::BIGINT AS total_sold_quantity,
    sum(total_price)::DECIMAL(18, 2) AS total_revenue, count(DISTINCT order_id) AS total_orders
FROM loaded_lines
GROUP BY 1
