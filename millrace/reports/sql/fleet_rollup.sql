SELECT sensor_type,
       ['location_and_type', 'location', 'type', 'fleet'][grouping(device_location, device_type) + 1]
           AS breakdown,
       device_location, device_type, count(*) AS reading_count,
       count(DISTINCT device_id) AS device_count,
       avg(sensor_val) AS average_val, min(sensor_val) AS min_val, max(sensor_val) AS max_val
FROM machine_sensors
WHERE isfinite(sensor_val)
GROUP BY sensor_type, CUBE (device_location, device_type)
