SELECT grouping(shipping_address_country, device_type, traffic_source, payment_method)::INT
        AS rollup_level,
    shipping_address_country, device_type, traffic_source, payment_method,
    count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(total_amount)::DECIMAL(18, 2) AS gross_amount,
    sum(discount_amount)::DECIMAL(18, 2) AS discount_amount,
    coalesce(sum(shipping_cost), 0)::DECIMAL(18, 2) AS shipping_cost,
    sum(net)::DECIMAL(18, 2) AS net_revenue
FROM (
    SELECT * REPLACE (
        coalesce(shipping_address_country, 'unknown') AS shipping_address_country,
        coalesce(device_type, 'unknown') AS device_type,
        coalesce(traffic_source, 'unknown') AS traffic_source,
        coalesce(payment_method, 'unknown') AS payment_method
    )
    FROM current_sales
)
GROUP BY CUBE (shipping_address_country, device_type, traffic_source, payment_method)
HAVING count(*) > 0
