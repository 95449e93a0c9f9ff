WITH RECURSIVE passes AS (
    SELECT order_id, order_day, total_amount, 0 AS round_number, 0::DOUBLE AS z_score,
        true AS goes_on
    FROM current_sales
    UNION ALL
    SELECT *, bool_or(abs(z) > 3 + 1e-12) OVER (PARTITION BY order_day)
    FROM (
        SELECT order_id, order_day, total_amount, round_number + 1,
            (total_amount - avg(total_amount) OVER peers)
                / nullif(stddev_pop(total_amount) OVER peers, 0) AS z
        FROM passes
        WHERE goes_on AND abs(z_score) <= 3 + 1e-12
        WINDOW peers AS (PARTITION BY order_day)
    )
)
SELECT * EXCLUDE (goes_on) FROM passes WHERE abs(z_score) > 3 + 1e-12
