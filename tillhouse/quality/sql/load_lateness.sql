SELECT order_day AS date, count(*) AS order_count,
    count(*) FILTER (delay < 0) AS early_orders,
    count(*) FILTER (delay > 3600) AS late_orders,
    count(*) FILTER (timezone('UTC', created_at)::DATE > order_day) AS missed_run_orders,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay,
    max(delay) AS max_delay
FROM (
    SELECT *, floor((epoch_us(created_at) - epoch_us(order_date)) / 1e6)::BIGINT AS delay
    FROM first_orders
)
GROUP BY 1
