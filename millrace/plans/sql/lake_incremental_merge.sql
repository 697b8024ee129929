WITH compared AS (
-- include plans/sql/compared_keys.sql
)
SELECT event_time, device_id, device_type, sensor_type, sensor_val, device_location,
       CASE WHEN lake_copies = 0 THEN 'inserted'
            WHEN lake_copies = 1 AND NOT differs THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM machine_sensors JOIN compared USING (event_time, device_id, sensor_type)
UNION ALL
SELECT event_time, device_id, device_type, sensor_type, sensor_val, device_location, 'kept'
FROM lake_readings ANTI JOIN machine_sensors USING (event_time, device_id, sensor_type)
