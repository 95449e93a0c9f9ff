WITH calendar AS (
    SELECT product_id,
        unnest(generate_series(min(order_day), DATE '2025-12-31', INTERVAL 1 DAY))::DATE
            AS order_day
    FROM current_lines
    GROUP BY 1
),
demand AS (
    SELECT product_id, coalesce(sum(quantity), 0) AS units
    FROM calendar
    LEFT JOIN current_lines USING (product_id, order_day)
    GROUP BY product_id, order_day
)
SELECT product_id, count(*) FILTER (units > 0) AS demand_days,
    avg(units) AS mean_daily, stddev_pop(units) AS stddev_daily,
    1.645 * stddev_daily * sqrt(14) AS safety_stock,
    14 * mean_daily + safety_stock AS reorder_point
FROM demand
GROUP BY 1
