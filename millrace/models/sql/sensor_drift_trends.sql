WITH hours AS (
-- include reports/sql/hourly_means.sql
), points AS (
    SELECT *, date_diff('hour', TIMESTAMP '2025-06-10', hour_start) / 24 AS days FROM hours
), lines AS (
    SELECT device_id, sensor_type, count(*) AS hour_count,
           regr_slope(hourly_val, days) AS slope_per_day,
           regr_intercept(hourly_val, days) AS current_level
    FROM points
    GROUP BY ALL
    HAVING hour_count >= 24
)
SELECT lines.*, sqrt(avg((hourly_val - current_level - slope_per_day * days) ** 2)) AS residual_rms
FROM lines JOIN points USING (device_id, sensor_type)
GROUP BY ALL
