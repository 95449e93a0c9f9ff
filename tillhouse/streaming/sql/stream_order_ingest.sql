SELECT DISTINCT ON (order_id) order_id, feed_id, received_at, customer_id,
    placed_at AS order_date, status, total AS total_amount, discount AS discount_amount,
    count(*) OVER (PARTITION BY order_id) AS deliveries
FROM order_documents
WHERE COLUMNS(['order_id', 'status', 'placed_at', 'total', 'discount']) IS NOT NULL
ORDER BY received_at DESC, feed_id DESC
