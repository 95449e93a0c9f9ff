SELECT event_id, ts::DATE AS event_date, event_type, value,
    avg(value) OVER peers AS group_mean,
    stddev_pop(value) OVER peers AS group_stddev,
    (value - group_mean) / nullif(group_stddev, 0) AS z_score
FROM events
WHERE ts IS NOT NULL AND isfinite(value)
WINDOW peers AS (PARTITION BY ts::DATE, event_type)
QUALIFY abs(z_score) > 3 + 1e-12
