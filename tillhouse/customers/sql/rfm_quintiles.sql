SELECT customer_id, last_order_date, total_orders, total_spent,
    (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS m_score,
    concat(r_score, f_score, m_score) AS rfm_score
FROM customer_totals
