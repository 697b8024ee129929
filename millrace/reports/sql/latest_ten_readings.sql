SELECT event_time, device_id, device_type, sensor_type, sensor_val, device_location
FROM machine_sensors
ORDER BY event_time DESC, device_id, sensor_type
LIMIT 10
