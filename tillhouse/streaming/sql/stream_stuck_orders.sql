WITH timers AS (
    SELECT DISTINCT ON (order_id) order_id, customer_id, total_amount,
        created_at AS processing_since, created_at + INTERVAL 72 HOUR AS deadline
    FROM raw_orders
    WHERE status = 'processing'
    ORDER BY created_at
)
SELECT *
FROM timers t
WHERE deadline < (SELECT max(created_at) FROM raw_orders)
    AND NOT EXISTS (
        FROM raw_orders o
        WHERE o.order_id = t.order_id AND status <> 'processing'
            AND created_at > processing_since AND created_at <= deadline
    )
