WITH series AS (
    SELECT date, coalesce(sum(net), 0)::DECIMAL(18, 2) AS revenue
    FROM (
        SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS date
        FROM current_sales
    )
    LEFT JOIN current_sales ON order_day = date
    GROUP BY 1
)
SELECT date, revenue,
    CASE WHEN count(*) OVER one_week = 7 THEN avg(revenue) OVER one_week END AS avg_7d,
    CASE WHEN count(*) OVER four_weeks = 28 THEN avg(revenue) OVER four_weeks END AS avg_28d,
    (sum(revenue) OVER this_month)::DECIMAL(18, 2) AS month_to_date,
    lag(revenue, 364) OVER (ORDER BY date) AS revenue_last_year,
    (revenue - revenue_last_year) / nullif(revenue_last_year, 0) AS yearly_growth
FROM series
WINDOW one_week AS (ORDER BY date ROWS 6 PRECEDING),
    four_weeks AS (ORDER BY date ROWS 27 PRECEDING),
    this_month AS (PARTITION BY date_trunc('month', date) ORDER BY date)
