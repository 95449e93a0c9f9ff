SELECT order_id, status, total_amount, count(*) AS line_count,
    sum(total_price)::DECIMAL(18, 2) AS line_total,
    (total_amount - sum(total_price))::DECIMAL(18, 2) AS difference,
    count(*) FILTER (total_price <> quantity * unit_price) AS bad_lines
FROM newest_orders
JOIN newest_items USING (order_id)
GROUP BY 1, 2, 3
HAVING difference <> 0 OR bad_lines > 0
