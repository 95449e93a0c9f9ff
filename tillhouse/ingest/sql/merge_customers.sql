SELECT *
FROM newest_customers
JOIN (
    SELECT customer_id,
        CASE
            WHEN max(created_at) < '2025-07-01 00:00:00+00' THEN 'kept'
            WHEN min(created_at) < '2025-07-01 00:00:00+00' THEN 'updated'
            ELSE 'inserted'
        END AS change
    FROM raw_customers
    GROUP BY 1
) USING (customer_id)
