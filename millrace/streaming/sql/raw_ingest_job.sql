WITH firsts AS (
-- include topic/sql/first_deliveries.sql
)
SELECT event_time, device_id, device_type, sensor_type, sensor_val, device_location
FROM machine_sensors
UNION ALL
SELECT event_time, device_id, device_type, sensor_type, sensor_val, device_location
FROM firsts ANTI JOIN machine_sensors USING (event_time, device_id, sensor_type)
