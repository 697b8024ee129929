WITH specs AS (
-- include condition/sql/usable_specs.sql
), sided AS (
    SELECT *, CASE WHEN sensor_val > nominal_mean + 3 * nominal_sd THEN 'high'
                   WHEN sensor_val < nominal_mean - 3 * nominal_sd THEN 'low'
                   ELSE 'normal' END AS direction
    FROM machine_sensors JOIN specs USING (sensor_type)
    WHERE isfinite(sensor_val)
), broken AS (
    SELECT *, direction <> lag(direction) OVER series
              OR event_time > lag(event_time) OVER series + INTERVAL 2 HOUR AS starts
    FROM sided
    WINDOW series AS (PARTITION BY device_id, sensor_type ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER series AS episode
    FROM broken
    WINDOW series AS (PARTITION BY device_id, sensor_type ORDER BY event_time)
)
SELECT device_id, sensor_type, min(event_time) AS started_at, max(event_time) AS ended_at,
       direction, count(*) AS reading_count,
       arg_max(sensor_val, abs(sensor_val - nominal_mean)) AS peak_val
FROM numbered
WHERE direction <> 'normal'
GROUP BY device_id, sensor_type, direction, episode
