WITH elements AS (
    SELECT feed_id, order_id, received_at, unnest(items) AS item,
        generate_subscripts(items, 1)::INT AS line_number
    FROM (SELECT *, json_extract(document, '$.items[*]') AS items FROM order_documents)
    WHERE order_id IS NOT NULL
),
texts AS (
    SELECT *,
        [
            nullif(field, '') FOR field IN json_extract_string(item, [
                'product_id', 'quantity', 'unit_price', 'total_price',
                'product_name', 'category', 'subcategory', 'brand'
            ])
        ] AS fields,
        '^-?\d+(\.\d+)?([eE][-+]?\d+)?$' AS numeral
    FROM elements
),
typed AS (
    SELECT feed_id, line_number, order_id, fields[1] AS product_id, fields[5] AS product_name,
        fields[6] AS category, fields[7] AS subcategory, fields[8] AS brand,
        try_cast(regexp_extract(fields[2], '^\d+$') AS UINTEGER)::BIGINT AS quantity,
        try_cast(regexp_extract(fields[3], numeral) AS DECIMAL(10, 2)) AS unit_price,
        try_cast(regexp_extract(fields[4], numeral) AS DECIMAL(10, 2)) AS total_price,
        received_at AS created_at,
        CASE
            WHEN list_count(fields[:4]) < 4 THEN 'missing_field'
            WHEN quantity IS NULL OR unit_price IS NULL OR total_price IS NULL THEN 'bad_value'
        END AS reject_reason
    FROM texts
)
SELECT * FROM typed WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT feed_id, line_number, reject_reason FROM typed WHERE reject_reason IS NOT NULL
