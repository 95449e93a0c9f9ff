SELECT date,
    count(DISTINCT customer_id) FILTER (date - order_day < 1) AS active_1d,
    count(DISTINCT customer_id) FILTER (date - order_day < 7) AS active_7d,
    count(DISTINCT customer_id) FILTER (date - order_day < 30) AS active_30d,
    count(DISTINCT customer_id) AS active_90d
FROM (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS date
    FROM customer_sales
)
LEFT JOIN customer_sales ON order_day BETWEEN date - 89 AND date
GROUP BY 1
