WITH breadth AS (
    SELECT customer_id, count(DISTINCT product_id) AS products FROM current_lines GROUP BY 1
),
devices AS (
    SELECT customer_id, device_type AS usual_device
    FROM customer_sales
    WHERE device_type IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, device_type) = 1
)
SELECT customer_id, created_at IS NOT NULL AS is_registered,
    email, country, is_premium, registration_date,
    coalesce(total_orders, 0) AS total_orders,
    coalesce(total_spent, 0)::DECIMAL(18, 2) AS total_spent,
    coalesce(products, 0) AS distinct_products,
    last_order_date, usual_device
FROM customer_totals
LEFT JOIN breadth USING (customer_id)
LEFT JOIN devices USING (customer_id)
FULL JOIN newest_customers USING (customer_id)
