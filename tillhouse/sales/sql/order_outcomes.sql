WITH starts AS (
    SELECT order_id, min(created_at) AS started_at
    FROM raw_orders
    WHERE status = 'processing'
    GROUP BY 1
),
durations AS (
    SELECT order_id, min(epoch_us(created_at) - epoch_us(started_at)) / 3.6e9 AS processing_hours
    FROM starts
    JOIN completed_rows USING (order_id)
    WHERE created_at > started_at
    GROUP BY 1
)
SELECT order_month, coalesce(payment_method, 'unknown') AS payment_method,
    count(*) AS order_count,
    count(*) FILTER (status = 'completed') AS completed_orders,
    count(*) FILTER (status = 'cancelled') AS cancelled_orders,
    count(*) FILTER (status = 'processing') AS processing_orders,
    order_count - completed_orders - cancelled_orders - processing_orders AS other_orders,
    cancelled_orders / order_count AS cancel_rate,
    count(*) FILTER (status = 'cancelled' AND order_id IN (SELECT order_id FROM completed_rows))
        AS reversed_orders,
    avg(processing_hours) AS avg_processing_hours
FROM newest_orders
LEFT JOIN durations USING (order_id)
GROUP BY 1, 2
