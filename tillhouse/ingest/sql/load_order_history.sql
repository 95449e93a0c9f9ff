WITH loaded AS (SELECT * FROM order_rows WHERE order_day BETWEEN '2025-01-01' AND '2026-01-01'),
items AS (
    SELECT first_day
    FROM raw_order_items
    JOIN (SELECT order_id, min(order_day) AS first_day FROM loaded GROUP BY 1) USING (order_id)
)
SELECT date, strftime(date, '%Y%m')::INT AS order_month, count(order_id) AS order_rows,
    (SELECT count(*) FROM items WHERE first_day = date) AS item_rows,
    coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS total_amount
FROM (SELECT DATE '2026-01-01' - range::INT AS date FROM range(366))
LEFT JOIN loaded ON order_day = date
GROUP BY date
