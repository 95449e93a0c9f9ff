WITH records AS (
    SELECT feed_id, received_at, nullif(trim(COLUMNS(* EXCLUDE (feed_id, received_at)), ' '), '')
    FROM customer_feed
),
typed AS (
    SELECT feed_id, customer_id, email, first_name, last_name, gender,
        try_cast(regexp_extract(age, '^\d+$') AS UTINYINT)::SMALLINT AS age,
        city, country,
        try_cast(regexp_extract(registration_date, '^\d{4}-\d\d-\d\d$') AS DATE)
            AS registration_date,
        try_cast(regexp_extract(customer_lifetime_value, '^-?\d+(\.\d+)?$') AS DECIMAL(10, 2))
            AS customer_lifetime_value,
        preferred_category,
        try_cast(regexp_extract(lower(is_premium), '^(true|false|1|0)$') AS BOOLEAN) AS is_premium,
        received_at AS created_at
    FROM records
),
verdicts AS (
    SELECT feed_id,
        CASE
            WHEN t.customer_id IS NULL THEN 'missing_key'
            WHEN (r.age IS NOT NULL AND t.age IS NULL)
                OR (r.registration_date IS NOT NULL AND t.registration_date IS NULL)
                OR (r.customer_lifetime_value IS NOT NULL AND t.customer_lifetime_value IS NULL)
                OR (r.is_premium IS NOT NULL AND t.is_premium IS NULL)
                THEN 'bad_value'
        END AS reject_reason
    FROM records r
    JOIN typed t USING (feed_id)
)
SELECT verdicts.feed_id, typed.* EXCLUDE (feed_id), reject_reason
FROM verdicts
LEFT JOIN typed ON typed.feed_id = verdicts.feed_id AND reject_reason IS NULL
