SELECT customer_id, total_orders, total_spent, last_order_date, customer_segment
FROM customer_totals
