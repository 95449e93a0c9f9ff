SELECT check_name, key_value, count(*) AS row_count, min(created_at) AS first_seen_at
FROM (
    SELECT 'order_without_items' AS check_name, order_id AS key_value, created_at
    FROM raw_orders ANTI JOIN raw_order_items USING (order_id)
    UNION ALL
    SELECT 'items_without_order', order_id, created_at
    FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'unknown_customer', customer_id, created_at
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL
    SELECT 'unknown_product', product_id, created_at
    FROM raw_order_items ANTI JOIN raw_products USING (product_id)
)
WHERE key_value IS NOT NULL
GROUP BY 1, 2
