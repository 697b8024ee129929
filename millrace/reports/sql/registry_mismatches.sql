WITH issues AS (
    SELECT device_id, 'unregistered' AS issue, event_time
    FROM machine_sensors ANTI JOIN machines USING (device_id)
    UNION ALL
    SELECT device_id, 'silent', NULL FROM machines ANTI JOIN machine_sensors USING (device_id)
    UNION ALL
    SELECT device_id, 'type_differs', event_time
    FROM machine_sensors JOIN machines USING (device_id)
    WHERE machine_sensors.device_type <> machines.device_type
    UNION ALL
    SELECT device_id, 'unlisted_sensor', event_time
    FROM machine_sensors JOIN machines USING (device_id)
    WHERE list_contains(sensor_types, sensor_type) IS NOT TRUE
)
SELECT device_id, issue, count(event_time) AS affected_rows, max(event_time) AS last_seen
FROM issues
GROUP BY ALL
