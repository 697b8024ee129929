SELECT window_start, window_type, device_id, device_type, sensor_type,
       average_val, min_val, max_val, reading_count
FROM sensor_aggregates
ORDER BY window_start DESC, window_type, device_id, device_type, sensor_type
LIMIT 10
