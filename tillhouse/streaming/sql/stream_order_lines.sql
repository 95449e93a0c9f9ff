SELECT order_id, customer_id, order_date, status, product_id, category, quantity, total_price,
    i.created_at AS loaded_at
FROM (SELECT DISTINCT * FROM raw_orders) o
JOIN raw_order_items i USING (order_id)
WHERE abs(epoch_us(i.created_at) - epoch_us(o.created_at)) <= 60000000
