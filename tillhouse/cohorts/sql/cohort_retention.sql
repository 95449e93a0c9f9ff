SELECT cohort_month, month_number, count(DISTINCT customer_id) AS customers_count,
    round(10000 * customers_count / first(customers_count) OVER cohort) / 100 AS retention_rate,
    0::DECIMAL(18, 2) AS avg_revenue_per_user
FROM cohort_rows
WHERE month_number <= 12
GROUP BY 1, 2
WINDOW cohort AS (PARTITION BY cohort_month ORDER BY month_number)
