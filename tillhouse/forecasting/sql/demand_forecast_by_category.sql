WITH history AS (
    SELECT coalesce(category, 'unknown') AS category, order_day - DATE '1970-01-01' AS t,
        sum(total_price)::DOUBLE AS y
    FROM loaded_lines
    GROUP BY 1, 2
),
trends AS (
    SELECT category, max(t) AS last_t, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept
    FROM history
    GROUP BY 1
    HAVING count(*) >= 14
),
residuals AS (
    SELECT category, t % 7 AS weekday, y - intercept - slope * t AS residual
    FROM history
    JOIN trends USING (category)
),
effects AS (SELECT category, weekday, avg(residual) AS effect FROM residuals GROUP BY 1, 2),
bands AS (
    SELECT category, 1.2815515655 * stddev_pop(residual - effect) AS reach
    FROM residuals
    JOIN effects USING (category, weekday)
    GROUP BY 1
),
future AS (SELECT *, last_t + unnest(range(1, 31)) AS t FROM trends JOIN bands USING (category))
SELECT future.category, DATE '1970-01-01' + t::INT AS forecast_date,
    intercept + slope * t + coalesce(effect, 0) AS predicted_revenue,
    predicted_revenue - reach AS predicted_revenue_lower,
    predicted_revenue + reach AS predicted_revenue_upper
FROM future
LEFT JOIN effects ON effects.category = future.category AND weekday = t % 7
