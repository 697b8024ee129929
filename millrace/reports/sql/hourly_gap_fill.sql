WITH hours AS (
-- include reports/sql/hourly_means.sql
), gaps AS (
    SELECT *, lead(hourly_val) OVER series AS next_val,
           date_diff('hour', hour_start, lead(hour_start) OVER series) AS distance
    FROM hours
    WINDOW series AS (PARTITION BY device_id, sensor_type ORDER BY hour_start)
), steps AS (
    SELECT *, unnest(range(1, distance)) AS step FROM gaps WHERE distance <= 7
)
SELECT *, false AS interpolated FROM hours
UNION ALL
SELECT device_id, sensor_type, hour_start + to_hours(step),
       (hourly_val * (distance - step) + next_val * step) / distance, true
FROM steps
