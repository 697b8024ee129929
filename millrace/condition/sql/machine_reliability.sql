WITH times AS (
    SELECT device_id, event_time, NULL AS fault_time FROM machine_sensors
    UNION ALL
    SELECT device_id, NULL, fault_time FROM machine_faults
)
SELECT device_id,
       count(DISTINCT date_trunc('hour', event_time)) AS operating_hours,
       count(DISTINCT date_trunc('hour', fault_time)) AS breakdowns,
       operating_hours / nullif(breakdowns, 0) AS hours_between_breakdowns
FROM times
GROUP BY device_id
