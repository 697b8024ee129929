SELECT event_time, device_id, device_type, sensor_type, sensor_val, device_location
FROM lake_readings
WHERE event_time >= TIMESTAMP '2025-06-05 06:00:00' AND event_time < TIMESTAMP '2025-06-07 18:00:00'
