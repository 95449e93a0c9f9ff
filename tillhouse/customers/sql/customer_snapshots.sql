WITH runs AS (
    SELECT *, unnest(['2025-10-01', '2025-11-01', '2025-12-01', '2026-01-01'])::DATE AS run_date
    FROM completed_rows
    WHERE customer_id IS NOT NULL
),
totals AS (
    SELECT customer_id, run_date, run_date - max(order_day) AS days_since_last_order,
        count(DISTINCT order_id) AS total_orders, sum(net)::DECIMAL(18, 2) AS total_spent
    FROM runs
    WHERE timezone('UTC', created_at) < run_date
    GROUP BY 1, 2
)
SELECT totals.*, customer_segment,
    run_date = max(run_date) OVER (PARTITION BY customer_id) AS is_current
FROM totals
JOIN segments ON r = least(greatest(days_since_last_order, 0), 366) AND f = least(total_orders, 10)
