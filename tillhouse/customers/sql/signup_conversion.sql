WITH waits AS (
    SELECT registration_date,
        CASE WHEN first_day < registration_date THEN 0 ELSE first_day - registration_date END
            AS wait
    FROM newest_customers
    LEFT JOIN (SELECT customer_id, min(order_day) AS first_day FROM customer_sales GROUP BY 1)
        USING (customer_id)
    WHERE registration_date IS NOT NULL
)
SELECT date_trunc('month', registration_date)::DATE AS registration_month,
    count(*) AS registered, count(wait) AS converted, count(*) FILTER (wait <= 30) AS converted_30d,
    count(wait) / count(*) AS conversion_rate, median(wait) AS median_wait_days
FROM waits
GROUP BY 1
