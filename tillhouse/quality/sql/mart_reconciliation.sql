WITH parts AS (
    SELECT order_month,
        sum(if(customer_id IS NULL, 0, net)) AS customer_mart_revenue,
        sum(if(customer_id IS NULL, net, 0)) AS guest_revenue,
        sum(if(loaded IS NULL, net, 0)) AS itemless_revenue,
        customer_mart_revenue + guest_revenue - itemless_revenue AS daily_sales_revenue,
        sum(if(loaded IS NULL, 0, discount_amount)) AS discounts,
        sum(coalesce(loaded - newest, 0)) AS superseded_line_revenue,
        sum(coalesce(newest - total_amount, 0)) AS line_mismatch,
        daily_sales_revenue + discounts + superseded_line_revenue + line_mismatch
            AS product_mart_revenue
    FROM completed_rows
    LEFT JOIN (SELECT order_id, sum(total_price) AS loaded FROM raw_order_items GROUP BY 1)
        USING (order_id)
    LEFT JOIN (SELECT order_id, sum(total_price) AS newest FROM newest_items GROUP BY 1)
        USING (order_id)
    GROUP BY 1
)
SELECT order_month, COLUMNS(* EXCLUDE order_month)::DECIMAL(18, 2) FROM parts
