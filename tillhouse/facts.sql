-- The terms that the SQL definitions share. Days and months are in UTC.
WITH order_rows AS (
    SELECT *,
        timezone('UTC', order_date)::DATE AS order_day,
        date_trunc('month', timezone('UTC', order_date))::DATE AS order_month,
        total_amount - discount_amount AS net
    FROM raw_orders
),

-- The raw layer as loaded: repeats count.
completed_rows AS (SELECT * FROM order_rows WHERE status = 'completed'),
sold_rows AS (
    SELECT *
    FROM completed_rows
    JOIN (SELECT order_id, sum(quantity) AS units FROM raw_order_items GROUP BY 1) USING (order_id)
),
loaded_lines AS (
    SELECT i.*, order_day, order_month FROM raw_order_items i JOIN completed_rows USING (order_id)
),
cohort_rows AS (
    SELECT *, date_diff('month', cohort_month, order_month)::INT AS month_number
    FROM (
        SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
        FROM completed_rows
        WHERE customer_id IS NOT NULL
    )
),

-- One version of everything.
first_orders AS (SELECT DISTINCT ON (order_id) * FROM order_rows ORDER BY created_at),
newest_orders AS (SELECT DISTINCT ON (order_id) * FROM order_rows ORDER BY created_at DESC),
newest_customers AS (
    SELECT DISTINCT ON (customer_id) * FROM raw_customers ORDER BY created_at DESC
),
newest_products AS (SELECT DISTINCT ON (product_id) * FROM raw_products ORDER BY created_at DESC),
newest_items AS (
    SELECT * FROM raw_order_items QUALIFY created_at = max(created_at) OVER (PARTITION BY order_id)
),
current_sales AS (SELECT * FROM newest_orders WHERE status = 'completed'),
customer_sales AS (SELECT * FROM current_sales WHERE customer_id IS NOT NULL),
current_lines AS (
    SELECT i.*, customer_id, order_date, order_day, order_month,
        coalesce(p.category, 'unknown') AS catalog_category
    FROM newest_items i
    JOIN current_sales USING (order_id)
    LEFT JOIN newest_products p USING (product_id)
),

-- The segment for every recency and number of orders. Clamp both to these ranges to look it up.
segments AS (
    SELECT r, f,
        CASE
            WHEN r <= 30 AND f >= 10 THEN 'Champions'
            WHEN r <= 30 AND f >= 5 THEN 'Loyal Customers'
            WHEN r <= 90 AND f >= 3 THEN 'Potential Loyalists'
            WHEN r <= 90 AND f = 1 THEN 'New Customers'
            WHEN r <= 180 THEN 'At Risk'
            WHEN r <= 365 THEN 'Cant Lose Them'
            ELSE 'Lost'
        END AS customer_segment
    FROM (SELECT r, unnest(range(1, 11)) AS f FROM range(367) days (r))
),
customer_totals AS (
    SELECT totals.*, customer_segment
    FROM (
        SELECT customer_id, count(*) AS total_orders, sum(net)::DECIMAL(18, 2) AS total_spent,
            max(order_day) AS last_order_date
        FROM customer_sales
        GROUP BY 1
    ) totals
    JOIN segments ON f = least(total_orders, 10)
        AND r = least(greatest(DATE '2026-01-01' - last_order_date, 0), 366)
),

-- Product classes, as loaded.
revenue_classes AS (
    SELECT product_id,
        sum(total_price)::DECIMAL(18, 2) AS total_revenue,
        rank() OVER falling AS revenue_rank,
        (sum(sum(total_price)) OVER falling)::DECIMAL(18, 2) AS cumulative_revenue,
        sum(sum(total_price)) OVER falling / nullif(sum(sum(total_price)) OVER (), 0)
            AS cumulative_share,
        CASE
            WHEN 100 * sum(sum(total_price)) OVER falling <= 80 * sum(sum(total_price)) OVER ()
                THEN 'A'
            WHEN 100 * sum(sum(total_price)) OVER falling <= 95 * sum(sum(total_price)) OVER ()
                THEN 'B'
            ELSE 'C'
        END AS abc_category
    FROM loaded_lines
    GROUP BY 1
    WINDOW falling AS (ORDER BY sum(total_price) DESC)
),
demand_classes AS (
    SELECT product_id, count(*) AS months_sold, avg(units) AS mean_quantity,
        stddev_pop(units) AS stddev_quantity,
        CASE WHEN sum(units) > 0 THEN stddev_pop(units) / avg(units) ELSE 0 END AS variation_coeff,
        CASE
            WHEN sum(units) <= 0 THEN 'X'
            WHEN 16 * count(*) * sum(units * units) <= 17 * sum(units) * sum(units) THEN 'X'
            WHEN 4 * count(*) * sum(units * units) <= 5 * sum(units) * sum(units) THEN 'Y'
            ELSE 'Z'
        END AS xyz_category
    FROM (SELECT product_id, sum(quantity) AS units FROM loaded_lines GROUP BY 1, order_month)
    GROUP BY 1
),

-- Order feed records: the JSON object if there is one, its fields as text, and the valid values.
order_texts AS (
    SELECT feed_id, received_at, document,
        unnest(json_transform(document, '{
            "order_id": "TEXT", "customer_id": "TEXT", "order_date": "TEXT", "status": "TEXT",
            "total_amount": "TEXT", "discount_amount": "TEXT", "shipping_cost": "TEXT",
            "payment_method": "TEXT", "shipping_address_city": "TEXT",
            "shipping_address_country": "TEXT", "device_type": "TEXT", "traffic_source": "TEXT"
        }'))
    FROM (
        SELECT *, if(json_type(try_cast(body AS JSON)) = 'OBJECT', body::JSON, NULL) AS document
        FROM order_feed
    )
),
order_documents AS (
    SELECT *,
        timezone('UTC', try_strptime(
            regexp_extract(order_date, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
        )) AS placed_at,
        try_cast(regexp_extract(total_amount, numeral) AS DECIMAL(10, 2)) AS total,
        try_cast(regexp_extract(discount_amount, numeral) AS DECIMAL(10, 2)) AS discount,
        try_cast(regexp_extract(shipping_cost, numeral) AS DECIMAL(10, 2)) AS shipping
    FROM (
        SELECT feed_id, received_at, document, '^-?\d+(\.\d+)?([eE][-+]?\d+)?$' AS numeral,
            nullif(COLUMNS(* EXCLUDE (feed_id, received_at, document)), '')
        FROM order_texts
    )
)
