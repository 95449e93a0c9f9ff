WITH history AS (
    SELECT order_day, order_day - DATE '1970-01-01' AS t, sum(net)::DOUBLE AS y
    FROM sold_rows
    GROUP BY 1
),
trend AS (
    SELECT *, max(order_day) OVER () AS last_date,
        CASE WHEN count(*) OVER () > 1 THEN regr_slope(y, t) OVER () ELSE 0 END AS slope,
        avg(y) OVER () - slope * avg(t) OVER () AS intercept
    FROM history
),
fitted AS (SELECT *, avg(y - intercept - slope * t) OVER (PARTITION BY t % 7) AS effect FROM trend),
future AS (
    SELECT last_date + unnest(range(1, 31))::INT AS forecast_date, slope, intercept,
        1.2815515655 * stddev_pop(y - intercept - slope * t - effect) AS reach
    FROM fitted
    GROUP BY last_date, slope, intercept
)
SELECT forecast_date,
    intercept + slope * (forecast_date - DATE '1970-01-01') + coalesce(effect, 0)
        AS predicted_revenue,
    predicted_revenue - reach AS predicted_revenue_lower,
    predicted_revenue + reach AS predicted_revenue_upper
FROM future
LEFT JOIN (SELECT isodow(order_day) AS weekday, avg(effect) AS effect FROM fitted GROUP BY 1)
    ON weekday = isodow(forecast_date)
