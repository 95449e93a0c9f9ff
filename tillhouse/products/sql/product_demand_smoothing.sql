WITH demand AS (
    SELECT product_id, order_day, sum(quantity)::DOUBLE AS units,
        (order_day - lag(order_day) OVER (PARTITION BY product_id ORDER BY order_day))::DOUBLE
            AS gap
    FROM current_lines
    GROUP BY 1, 2
    HAVING sum(quantity) > 0
)
SELECT product_id, count(*) AS demand_days,
    list_reduce(list(units ORDER BY order_day), lambda so_far, x: 0.9 * so_far + 0.1 * x)
        AS smoothed_size,
    list_reduce(list(gap ORDER BY order_day)[2:], lambda so_far, x: 0.9 * so_far + 0.1 * x)
        AS smoothed_gap,
    smoothed_size / smoothed_gap AS daily_rate
FROM demand
GROUP BY 1
HAVING count(*) > 1
