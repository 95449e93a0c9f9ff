WITH typed AS (
    SELECT feed_id, order_id, customer_id, placed_at AS order_date, status,
        total AS total_amount, discount AS discount_amount, shipping AS shipping_cost,
        payment_method, shipping_address_city, shipping_address_country, device_type,
        traffic_source, received_at AS created_at,
        CASE
            WHEN document IS NULL THEN 'malformed'
            WHEN list_count([order_id, d.order_date, status, d.total_amount, d.discount_amount]) < 5
                THEN 'missing_field'
            WHEN placed_at IS NULL OR total IS NULL OR discount IS NULL
                OR (d.shipping_cost IS NOT NULL AND shipping IS NULL) THEN 'bad_value'
        END AS reject_reason
    FROM order_documents d
)
SELECT * FROM typed WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT feed_id, reject_reason FROM typed WHERE reject_reason IS NOT NULL
