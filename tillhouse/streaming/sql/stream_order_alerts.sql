SELECT order_id, customer_id, created_at, total_amount,
    count(*) OVER history AS prior_orders,
    avg(total_amount) OVER history AS prior_mean,
    stddev_pop(total_amount) OVER history AS prior_stddev,
    (total_amount - prior_mean) / prior_stddev AS z_score
FROM first_orders
WHERE customer_id IS NOT NULL
WINDOW history AS (
    PARTITION BY customer_id ORDER BY epoch_us(created_at)
    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY prior_orders >= 10
    AND min(total_amount) OVER history < max(total_amount) OVER history
    AND abs(z_score) > 3 + 1e-12
