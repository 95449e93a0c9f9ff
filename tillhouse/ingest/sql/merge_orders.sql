SELECT o.* EXCLUDE (order_day, order_month, net),
    strftime(order_day, '%Y%m')::INT AS order_month,
    CASE
        WHEN o.created_at < '2025-12-01 00:00:00+00' THEN 'kept'
        WHEN first_loaded_at < '2025-12-01 00:00:00+00' THEN 'updated'
        ELSE 'inserted'
    END AS change
FROM newest_orders o
JOIN (SELECT order_id, created_at AS first_loaded_at FROM first_orders) USING (order_id)
