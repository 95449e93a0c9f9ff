SELECT cohort_month, month_number, count(DISTINCT customer_id) AS customers_count,
    sum(net)::DECIMAL(18, 2) AS total_revenue,
    (round((100 * sum(net))::BIGINT / customers_count) / 100)::DECIMAL(18, 2)
        AS avg_revenue_per_user,
    (round((100 * sum(sum(net)) OVER cohort)::BIGINT / first(customers_count) OVER cohort) / 100)
        ::DECIMAL(18, 2) AS cumulative_revenue_per_customer
FROM cohort_rows
WHERE month_number <= 12
GROUP BY 1, 2
WINDOW cohort AS (PARTITION BY cohort_month ORDER BY month_number)
