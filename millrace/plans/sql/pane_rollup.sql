WITH grained AS (
    SELECT *, unnest(['minute', 'hour', 'day']) AS grain
    FROM machine_sensors
    WHERE isfinite(sensor_val)
)
SELECT grain, date_trunc(grain, event_time)::TIMESTAMP AS period_start,
       device_id, device_type, sensor_type,
       avg(sensor_val) AS average_val, min(sensor_val) AS min_val, max(sensor_val) AS max_val,
       count(*) AS reading_count
FROM grained
GROUP BY ALL
