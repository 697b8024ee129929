-- The instants at which a machine has a finite temperature (t), vibration (v) and pressure (p).
SELECT device_id, event_time,
       max(sensor_val) FILTER (sensor_type = 'bearing_temp') AS t,
       max(sensor_val) FILTER (sensor_type = 'vibration_rms') AS v,
       max(sensor_val) FILTER (sensor_type = 'line_pressure') AS p
FROM machine_sensors
WHERE isfinite(sensor_val)
GROUP BY ALL
HAVING t IS NOT NULL AND v IS NOT NULL AND p IS NOT NULL
