WITH lines AS (SELECT * FROM current_lines JOIN customer_totals USING (customer_id)),
curve AS (
    SELECT product_id, sum(revenue) OVER (ORDER BY revenue DESC) AS so_far,
        sum(revenue) OVER () AS overall
    FROM (SELECT product_id, sum(total_price) AS revenue FROM lines GROUP BY 1)
)
SELECT customer_segment,
    CASE WHEN so_far <= 0.8 * overall THEN 'A' WHEN so_far <= 0.95 * overall THEN 'B' ELSE 'C' END
        AS abc_category,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT product_id) AS product_count,
    sum(quantity)::BIGINT AS quantity,
    sum(total_price)::DECIMAL(18, 2) AS revenue
FROM lines
JOIN curve USING (product_id)
GROUP BY 1, 2
