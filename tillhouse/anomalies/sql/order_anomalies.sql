SELECT order_id, order_date, total_amount,
    (round((100 * sum(total_amount) OVER ())::BIGINT / count(*) OVER ()) / 100)::DECIMAL(18, 2)
        AS avg_amount_for_day,
    stddev_pop(total_amount) OVER () AS stddev_amount_for_day,
    (total_amount - avg(total_amount) OVER ()) / nullif(stddev_amount_for_day, 0) AS z_score
FROM completed_rows
WHERE order_day = '2025-12-31'
QUALIFY abs(z_score) > 3 + 1e-12
