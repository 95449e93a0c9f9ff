SELECT *
FROM newest_products
JOIN (
    SELECT product_id, count(DISTINCT created_at) AS version_count,
        min(created_at) AS first_loaded_at
    FROM raw_products
    GROUP BY 1
) USING (product_id)
