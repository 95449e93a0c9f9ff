WITH periods AS (
    SELECT order_month,
        count(DISTINCT order_id) AS total_orders,
        count(DISTINCT customer_id) AS total_customers,
        sum(net)::DECIMAL(18, 2) AS total_revenue,
        (round((100 * sum(net))::BIGINT / count(*)) / 100)::DECIMAL(18, 2) AS avg_order_value,
        sum(units)::BIGINT AS total_items_sold
    FROM sold_rows
    GROUP BY ROLLUP (order_month)
    HAVING count(*) > 0
)
SELECT coalesce(strftime(this.order_month, '%Y-%m'), 'total') AS period,
    this.* EXCLUDE (order_month),
    (this.total_revenue - earlier.total_revenue) / nullif(earlier.total_revenue, 0)
        AS revenue_growth
FROM periods this
LEFT JOIN periods earlier ON earlier.order_month = this.order_month - INTERVAL 1 MONTH
