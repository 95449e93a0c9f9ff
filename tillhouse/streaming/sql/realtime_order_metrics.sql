WITH windows AS (
    SELECT timezone('UTC', date_trunc('hour', timezone('UTC', order_date))) AS timestamp,
        coalesce(traffic_source, '') AS dimension,
        count(*)::DOUBLE AS order_count,
        sum(net)::DOUBLE AS net_amount,
        count(DISTINCT customer_id)::DOUBLE AS customer_count
    FROM first_orders
    GROUP BY 1, 2
)
SELECT timestamp, metric_name, metric_value, dimension
FROM windows UNPIVOT (metric_value FOR metric_name IN (order_count, net_amount, customer_count))
