WITH records AS (
    SELECT feed_id, received_at,
        regexp_full_match(body || ',', '(("([^"]|"")*"|[^",]*),){11}') AS is_sound,
        [
            nullif(trim(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ' '), '')
            FOR field IN regexp_extract_all(body || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM product_feed
),
typed AS (
    SELECT feed_id, fields[1] AS product_id, fields[2] AS product_name, fields[3] AS category,
        fields[4] AS subcategory, fields[5] AS brand, fields[6] AS supplier,
        try_cast(regexp_extract(fields[7], '^-?\d+(\.\d+)?$') AS DECIMAL(10, 2)) AS unit_cost,
        try_cast(regexp_extract(fields[8], '^-?\d+(\.\d+)?$') AS DECIMAL(10, 2)) AS unit_price,
        try_cast(regexp_extract(fields[9], '^-?\d+(\.\d+)?$') AS DECIMAL(5, 2)) AS weight_kg,
        try_cast(regexp_extract(lower(fields[10]), '^(true|false|1|0)$') AS BOOLEAN) AS is_active,
        try_cast(regexp_extract(fields[11], '^\d{4}-\d\d-\d\d$') AS DATE) AS launch_date,
        received_at AS created_at
    FROM records
),
verdicts AS (
    SELECT feed_id,
        CASE
            WHEN is_sound IS NOT TRUE THEN 'malformed'
            WHEN product_id IS NULL THEN 'missing_key'
            WHEN list_count(fields[7:]) > list_count([unit_cost, unit_price, weight_kg])
                + list_count([is_active]) + list_count([launch_date]) THEN 'bad_value'
        END AS reject_reason
    FROM records
    JOIN typed USING (feed_id)
)
SELECT verdicts.feed_id, typed.* EXCLUDE (feed_id), reject_reason
FROM verdicts
LEFT JOIN typed ON typed.feed_id = verdicts.feed_id AND reject_reason IS NULL
