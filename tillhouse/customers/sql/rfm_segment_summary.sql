WITH totals AS (
    SELECT DATE '2026-01-01' - max(order_day) AS recency, count(DISTINCT order_id) AS frequency,
        sum(net) AS spent
    FROM completed_rows
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_segment, count(*) AS customer_count,
    count(*) / sum(count(*)) OVER () AS customer_share,
    sum(spent)::DECIMAL(18, 2) AS total_spent,
    avg(spent) AS avg_spent, avg(frequency) AS avg_orders, avg(recency) AS avg_recency_days
FROM totals
JOIN segments ON r = least(greatest(recency, 0), 366) AND f = least(frequency, 10)
GROUP BY 1
