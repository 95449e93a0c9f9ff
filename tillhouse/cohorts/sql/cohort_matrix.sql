WITH cells AS (
    SELECT cohort_month, month_number, count(DISTINCT customer_id) AS buyers,
        first(buyers) OVER (PARTITION BY cohort_month ORDER BY month_number) AS cohort_size
    FROM cohort_rows
    GROUP BY 1, 2
)
SELECT *
FROM (
    SELECT cohort_month, cohort_size, 'm' || month_number AS heading,
        round(10000 * buyers / cohort_size) / 100 AS rate
    FROM cells
)
PIVOT (max(rate) FOR heading IN (
    'm0', 'm1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7', 'm8', 'm9', 'm10', 'm11', 'm12'
))
