SELECT event_time, device_id, device_type, sensor_type, sensor_val, device_location,
       event_time::DATE AS reading_date
FROM machine_sensors
