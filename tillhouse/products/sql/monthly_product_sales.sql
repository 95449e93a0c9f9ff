SELECT product_id, order_month AS sale_month, sum(quantity)::BIGINT AS monthly_quantity,
    sum(total_price)::DECIMAL(18, 2) AS monthly_revenue, count(DISTINCT order_id) AS order_count
FROM loaded_lines
GROUP BY 1, 2
