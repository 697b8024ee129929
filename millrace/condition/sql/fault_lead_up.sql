SELECT fault_id, sensor_type, fault.device_id, count(sensor_val) AS reading_count,
       avg(sensor_val) AS average_val, min(sensor_val) AS min_val, max(sensor_val) AS max_val,
       arg_max(sensor_val, event_time) AS last_val
FROM machine_faults AS fault
LEFT JOIN (SELECT * FROM machine_sensors WHERE isfinite(sensor_val)) AS reading
     ON fault.device_id = reading.device_id
     AND event_time >= fault_time - INTERVAL 6 HOUR AND event_time < fault_time
GROUP BY ALL
