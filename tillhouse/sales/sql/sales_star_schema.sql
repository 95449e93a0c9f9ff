WITH weighted AS (
    SELECT *,
        CASE WHEN max(gross_amount) OVER (PARTITION BY order_id) > 0
            THEN (100 * greatest(gross_amount, 0))::HUGEINT ELSE 1 END AS weight
    FROM (
        SELECT order_id, product_id, sum(quantity)::BIGINT AS quantity,
            sum(total_price) AS gross_amount
        FROM current_lines
        GROUP BY ALL
    )
),
cut AS (
    SELECT order_id, product_id, kind, cents,
        abs(cents) * weight // sum(weight) OVER (PARTITION BY order_id, kind) AS share,
        abs(cents) * weight % sum(weight) OVER (PARTITION BY order_id, kind) AS remainder
    FROM weighted
    JOIN (
        SELECT order_id, unnest(['discount', 'shipping']) AS kind,
            (100 * unnest([discount_amount, coalesce(shipping_cost, 0)]))::BIGINT AS cents
        FROM current_sales
    ) USING (order_id)
),
shares AS (
    SELECT order_id, product_id,
        0.01 * sum(cents) FILTER (kind = 'discount') AS discount,
        0.01 * sum(cents) FILTER (kind = 'shipping') AS shipping
    FROM (
        SELECT order_id, product_id, kind,
            sign(cents) * (share + (
                row_number() OVER (PARTITION BY order_id, kind ORDER BY remainder DESC, product_id)
                <= abs(cents) - sum(share) OVER (PARTITION BY order_id, kind)
            )::INT) AS cents
        FROM cut
    )
    GROUP BY ALL
)
SELECT w.order_id, w.product_id, s.customer_id, s.order_date,
    (
        SELECT max(created_at) FROM raw_customers c
        WHERE c.customer_id = s.customer_id AND c.created_at <= s.order_date
    ) AS customer_version,
    (
        SELECT max(created_at) FROM raw_products p
        WHERE p.product_id = w.product_id AND p.created_at <= s.order_date
    ) AS product_version,
    quantity, gross_amount::DECIMAL(18, 2) AS gross_amount,
    discount::DECIMAL(18, 2) AS allocated_discount, shipping::DECIMAL(18, 2) AS allocated_shipping,
    (gross_amount - discount)::DECIMAL(18, 2) AS net_revenue
FROM weighted w
JOIN shares USING (order_id, product_id)
JOIN current_sales s USING (order_id)
