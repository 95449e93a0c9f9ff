WITH versions AS (
    SELECT *, lead(created_at) OVER (PARTITION BY order_id ORDER BY created_at) AS replaced_at
    FROM (SELECT DISTINCT order_id, created_at, order_day, status, net FROM order_rows)
)
SELECT order_id, posted_at, order_day AS sales_date, sum(direction)::INT AS order_change,
    sum(direction * net)::DECIMAL(18, 2) AS revenue_change,
    date_diff('month', order_day, timezone('UTC', posted_at)::DATE) > 0 AS is_restatement
FROM (
    SELECT *, unnest([created_at, replaced_at]) AS posted_at, unnest([1, -1]) AS direction
    FROM versions
    WHERE status = 'completed'
)
WHERE posted_at IS NOT NULL
GROUP BY 1, 2, 3
HAVING order_change != 0 OR revenue_change != 0
