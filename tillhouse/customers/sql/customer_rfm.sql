WITH totals AS (
    SELECT customer_id, min(order_day) AS first_order_date, max(order_day) AS last_order_date,
        DATE '2026-01-01' - max(order_day) AS days_since_last_order,
        count(DISTINCT order_id) AS total_orders,
        sum(net)::DECIMAL(18, 2) AS total_spent,
        (round((100 * sum(net))::BIGINT / count(*)) / 100)::DECIMAL(18, 2) AS avg_order_value
    FROM completed_rows
    WHERE customer_id IS NOT NULL
    GROUP BY 1
)
-- A digit is 1 plus the number of bounds met.
SELECT totals.*, '' AS favorite_category, customer_segment,
    concat(
        1 + len([bound FOR bound IN [30, 60, 90, 180] IF days_since_last_order <= bound]),
        1 + len([bound FOR bound IN [20, 10, 5, 2] IF total_orders >= bound]),
        1 + len([bound FOR bound IN [5000, 2000, 1000, 500] IF total_spent >= bound])
    ) AS rfm_score,
    0::DOUBLE AS churn_probability
FROM totals
JOIN segments ON r = least(greatest(days_since_last_order, 0), 366) AND f = least(total_orders, 10)
