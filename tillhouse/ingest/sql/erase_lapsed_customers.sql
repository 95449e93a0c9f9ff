SELECT customer_id, timezone('UTC', max(active))::DATE AS last_activity_date,
    DATE '2026-01-01' - last_activity_date > 365 AS is_erased,
    count(*) AS stored_rows, sum(list_count(personal))::BIGINT AS values_before,
    if(is_erased, 0, values_before) AS values_after
FROM (
    SELECT customer_id, min(created_at) OVER (PARTITION BY customer_id) AS active,
        [email, first_name, last_name, gender, age::TEXT, city] AS personal
    FROM raw_customers
    UNION ALL SELECT customer_id, order_date, [shipping_address_city] FROM raw_orders
    UNION ALL SELECT customer_id, created_at, [review_text] FROM product_reviews
)
WHERE customer_id IS NOT NULL
GROUP BY 1
