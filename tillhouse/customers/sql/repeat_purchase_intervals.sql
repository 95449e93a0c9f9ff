SELECT customer_id, count(*) AS total_orders, avg(gap) AS mean_gap_days,
    median(gap) AS median_gap_days, max(gap)::INT AS max_gap_days,
    (DATE '2026-01-01' - max(order_day))::INT AS days_since_last_order,
    days_since_last_order > max_gap_days AS is_overdue
FROM (
    SELECT *, order_day - lag(order_day) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM customer_sales
)
GROUP BY 1
HAVING count(*) > 1
