SELECT strftime(order_day, '%Y%m')::INT AS order_month, sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after, count(DISTINCT order_id) AS order_count,
    sum(total_amount)::DECIMAL(18, 2) AS total_amount,
    min(order_date) AS first_order_at, max(order_date) AS last_order_at
FROM (SELECT *, count(*) AS copies FROM order_rows GROUP BY ALL)
GROUP BY 1
