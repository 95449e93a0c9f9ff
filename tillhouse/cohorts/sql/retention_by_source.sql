WITH firsts AS (
    SELECT DISTINCT ON (customer_id) customer_id, order_month AS cohort_month,
        coalesce(traffic_source, 'unknown') AS first_source
    FROM customer_sales
    ORDER BY order_date, order_id
),
cells AS (
    SELECT first_source, cohort_month,
        date_diff('month', cohort_month, order_month)::INT AS month_number,
        count(DISTINCT customer_id) AS customers_count
    FROM customer_sales
    JOIN firsts USING (customer_id)
    GROUP BY 1, 2, 3
)
SELECT *,
    round(10000 * customers_count / first(customers_count) OVER cohort) / 100 AS retention_rate
FROM cells
WHERE month_number <= 12
WINDOW cohort AS (PARTITION BY first_source, cohort_month ORDER BY month_number)
