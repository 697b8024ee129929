WITH expired AS (
    SELECT *, if(isfinite(sensor_val), sensor_val, NULL) AS finite_val
    FROM machine_sensors
    WHERE event_time < TIMESTAMP '2025-03-12 02:00:00'
)
SELECT date_trunc('hour', event_time) AS hour_start, device_id, device_type, sensor_type,
       count(*) AS row_count, count(finite_val) AS value_count, avg(finite_val) AS average_val,
       min(finite_val) AS min_val, max(finite_val) AS max_val
FROM expired
GROUP BY ALL
