WITH curve AS (
    SELECT *, sum(total_revenue) OVER (PARTITION BY category ORDER BY total_revenue DESC) AS so_far,
        sum(total_revenue) OVER (PARTITION BY category) AS overall
    FROM (
        SELECT product_id, catalog_category AS category,
            sum(total_price)::DECIMAL(18, 2) AS total_revenue
        FROM current_lines
        GROUP BY 1, 2
    )
)
SELECT product_id, category, total_revenue, so_far / nullif(overall, 0) AS cumulative_share,
    CASE WHEN so_far <= 0.8 * overall THEN 'A' WHEN so_far <= 0.95 * overall THEN 'B' ELSE 'C' END
        AS abc_category
FROM curve
