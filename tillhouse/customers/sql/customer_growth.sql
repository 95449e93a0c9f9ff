WITH active AS (
    SELECT DISTINCT customer_id, order_month AS activity_month,
        order_month = min(order_month) OVER (PARTITION BY customer_id) AS is_new
    FROM customer_sales
),
expected AS (
    SELECT customer_id, (activity_month + INTERVAL 1 MONTH)::DATE AS activity_month,
        true AS was_active
    FROM active
),
calendar AS (
    SELECT unnest(generate_series(min(activity_month), max(activity_month), INTERVAL 1 MONTH))::DATE
        AS activity_month
    FROM active
)
SELECT activity_month, count(is_new) AS active_customers,
    count(*) FILTER (is_new) AS new_customers,
    count(is_new) FILTER (was_active) AS retained_customers,
    active_customers - new_customers - retained_customers AS reactivated_customers,
    count(was_active) FILTER (is_new IS NULL) AS lapsed_customers
FROM calendar
LEFT JOIN (SELECT * FROM active FULL JOIN expected USING (customer_id, activity_month))
    USING (activity_month)
GROUP BY 1
