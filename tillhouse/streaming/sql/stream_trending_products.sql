SELECT window_start,
    (row_number() OVER (
        PARTITION BY window_start ORDER BY count(DISTINCT order_id) DESC, product_id
    ))::INT AS place,
    product_id,
    count(DISTINCT order_id) AS order_count
FROM (
    SELECT order_id, product_id,
        timezone('UTC', created_at)::DATE - unnest(range(7))::INT AS window_start
    FROM raw_order_items
)
GROUP BY window_start, product_id
QUALIFY place <= 10
