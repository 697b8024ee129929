SELECT device_id, sensor_type, event_time, sensor_val,
       time_bucket(INTERVAL 6 HOUR, event_time) AS bucket_start
FROM machine_sensors
WHERE isfinite(sensor_val)
WINDOW bucket AS (PARTITION BY device_id, sensor_type, bucket_start)
QUALIFY 1 IN (
    row_number() OVER (bucket ORDER BY event_time),
    row_number() OVER (bucket ORDER BY event_time DESC),
    row_number() OVER (bucket ORDER BY sensor_val, event_time),
    row_number() OVER (bucket ORDER BY sensor_val DESC, event_time)
)
