WITH RECURSIVE demand AS (
    SELECT product_id, order_day - DATE '2025-10-03' AS day, sum(quantity)::BIGINT AS units
    FROM current_lines
    GROUP BY ALL
),
targets AS (
    SELECT product_id, greatest(ceil(
        14 * avg(coalesce(units, 0)) + 1.645 * stddev_pop(coalesce(units, 0)) * sqrt(14)
    ), 0)::BIGINT AS target_stock
    FROM (SELECT product_id, unnest(range(min(day), 0)) AS day FROM demand GROUP BY 1)
    LEFT JOIN demand USING (product_id, day)
    GROUP BY 1
),
-- `deliveries` lists the units that are due on each of the next 14 days.
days AS (
    SELECT product_id, -1 AS day, 0::BIGINT AS wanted, 0::BIGINT AS served, target_stock AS stock,
        repeat([0::BIGINT], 14) AS deliveries
    FROM targets
    UNION ALL
    SELECT p.product_id, p.day + 1, greatest(units, 0) AS asked,
        least(asked, stock + deliveries[1]) AS sold, stock + deliveries[1] - sold,
        list_append(deliveries[2:], sold)
    FROM days p
    LEFT JOIN demand d ON d.product_id = p.product_id AND d.day = p.day + 1
    WHERE p.day < 89
)
SELECT product_id, target_stock, sum(wanted)::BIGINT AS demand_units,
    sum(wanted - served)::BIGINT AS lost_units, count_if(wanted > served)::INT AS stockout_days,
    avg(stock) AS avg_stock, sum(served) / nullif(sum(wanted), 0) AS fill_rate
FROM days
JOIN targets USING (product_id)
WHERE day >= 0
GROUP BY 1, 2
