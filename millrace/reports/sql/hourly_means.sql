-- The mean finite value of each series per clock hour.
SELECT device_id, sensor_type, date_trunc('hour', event_time) AS hour_start,
       avg(sensor_val) AS hourly_val
FROM machine_sensors
WHERE isfinite(sensor_val)
GROUP BY ALL
