WITH revenues AS (
    SELECT product_id, order_day >= '2025-01-02' AS is_latest, sum(total_price) AS revenue
    FROM current_lines
    WHERE order_day BETWEEN '2024-01-04' AND '2025-12-31'
    GROUP BY 1, 2
),
classed AS (
    SELECT *, sum(revenue) OVER (PARTITION BY is_latest ORDER BY revenue DESC) AS so_far,
        sum(revenue) OVER (PARTITION BY is_latest) AS total,
        CASE WHEN so_far <= 0.8 * total THEN 'A' WHEN so_far <= 0.95 * total THEN 'B' ELSE 'C' END
            AS abc
    FROM revenues
)
SELECT product_id,
    coalesce(earlier.abc, 'None') AS from_class,
    coalesce(earlier.revenue, 0)::DECIMAL(18, 2) AS from_revenue,
    coalesce(later.abc, 'None') AS to_class,
    coalesce(later.revenue, 0)::DECIMAL(18, 2) AS to_revenue
FROM (FROM classed WHERE NOT is_latest) earlier
FULL JOIN (FROM classed WHERE is_latest) later USING (product_id)
WHERE from_class <> to_class
