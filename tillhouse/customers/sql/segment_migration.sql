WITH totals AS (
    SELECT count(*) FILTER (order_day < '2025-10-01') AS orders_then,
        DATE '2025-10-01' - max(order_day) FILTER (order_day < '2025-10-01') AS recency_then,
        count(*) AS orders_now,
        DATE '2026-01-01' - max(order_day) AS recency_now,
        sum(net) FILTER (order_day >= '2025-10-01') AS spent
    FROM customer_sales
    WHERE order_day < '2026-01-01'
    GROUP BY customer_id
)
SELECT coalesce(earlier.customer_segment, 'None') AS from_segment,
    later.customer_segment AS to_segment,
    count(*) AS customer_count,
    coalesce(sum(spent), 0)::DECIMAL(18, 2) AS quarter_revenue
FROM totals
JOIN segments later ON later.r = least(recency_now, 366) AND later.f = least(orders_now, 10)
LEFT JOIN segments earlier
    ON earlier.r = least(recency_then, 366) AND earlier.f = least(orders_then, 10)
GROUP BY 1, 2
