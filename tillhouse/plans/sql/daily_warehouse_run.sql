SELECT 'raw_products' AS table_name, count(*) AS row_count FROM raw_products
UNION ALL SELECT 'raw_customers', count(*) FROM raw_customers
UNION ALL SELECT 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT 'raw_order_items', count(*) FROM raw_order_items
UNION ALL SELECT 'stg_daily_sales', count(DISTINCT order_day) FROM sold_rows
UNION ALL SELECT 'dwh_customer_360', count(DISTINCT customer_id) FROM completed_rows
UNION ALL SELECT 'dwh_product_performance', count(DISTINCT product_id) FROM loaded_lines
UNION ALL SELECT 'dwh_demand_forecast', if(count(*) > 0, 30, 0) FROM sold_rows
UNION ALL
SELECT 'cohort_retention', count(DISTINCT (cohort_month, month_number))
FROM cohort_rows
WHERE month_number <= 12
UNION ALL
SELECT 'dwh_order_anomalies', count(*)
FROM (
    FROM completed_rows
    WHERE order_day = '2025-12-31'
    QUALIFY abs(total_amount - avg(total_amount) OVER ())
        / nullif(stddev_pop(total_amount) OVER (), 0) > 3 + 1e-12
)
