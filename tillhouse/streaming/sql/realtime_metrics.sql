WITH windows AS (
    SELECT timezone('UTC', date_trunc('hour', ts)) AS timestamp,
        coalesce(event_type, '') AS dimension,
        count(*)::DOUBLE AS event_count,
        coalesce(sum(value) FILTER (isfinite(value)), 0) AS event_value_sum
    FROM (SELECT DISTINCT event_id, ts, event_type, value FROM events)
    WHERE date_trunc('hour', ts) + INTERVAL 2 HOUR <= (SELECT max(ts) FROM events)
    GROUP BY 1, 2
)
SELECT timestamp, metric_name, metric_value, dimension
FROM windows UNPIVOT (metric_value FOR metric_name IN (event_count, event_value_sum))
