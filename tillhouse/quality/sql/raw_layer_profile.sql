WITH stored AS (
    SELECT 'raw_orders' AS table_name, to_json(t) AS record FROM raw_orders t
    UNION ALL SELECT 'raw_order_items', to_json(t) FROM raw_order_items t
    UNION ALL SELECT 'raw_customers', to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_products', to_json(t) FROM raw_products t
),
cells AS (
    SELECT table_name, column_name, record, record ->> column_name AS cell,
        data_type = 'VARCHAR' AS is_text,
        data_type LIKE '%INT' OR data_type LIKE 'DECIMAL%' AS is_number
    FROM information_schema.columns
    LEFT JOIN stored USING (table_name)
    WHERE table_name IN ('raw_orders', 'raw_order_items', 'raw_customers', 'raw_products')
)
SELECT table_name, column_name, count(record) AS row_count,
    count(record) - count(DISTINCT record) AS repeated_rows,
    count(record) - count(cell) AS null_count,
    count(*) FILTER (is_text AND trim(cell, ' ') = '') AS blank_count,
    count(*) FILTER (is_number AND try_cast(cell AS DOUBLE) < 0) AS negative_count,
    count(DISTINCT cell) AS distinct_count,
    (max(length(cell)) FILTER (is_text))::INT AS max_length
FROM cells
GROUP BY 1, 2
