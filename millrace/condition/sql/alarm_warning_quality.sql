WITH specs AS (
-- include condition/sql/usable_specs.sql
), alarms AS (
    SELECT DISTINCT sensor_type, device_id, date_trunc('hour', event_time) AS alarm_hour
    FROM machine_sensors JOIN specs USING (sensor_type)
    WHERE isfinite(sensor_val) AND abs(sensor_val - nominal_mean) > 3 * nominal_sd
), breakdowns AS (
    SELECT DISTINCT device_id AS broken_id, date_trunc('hour', fault_time) AS fault_hour
    FROM machine_faults
)
SELECT sensor_type,
       count(DISTINCT (device_id, alarm_hour)) AS alarm_hours,
       count(DISTINCT (device_id, alarm_hour)) FILTER (fault_hour IS NOT NULL) AS confirmed_hours,
       count(DISTINCT (device_id, fault_hour)) FILTER (fault_hour IS NOT NULL)
           AS announced_breakdowns,
       confirmed_hours / alarm_hours AS confirmed_share,
       announced_breakdowns / nullif((SELECT count(*) FROM breakdowns), 0) AS announced_share
FROM alarms LEFT JOIN breakdowns
    ON device_id = broken_id
   AND fault_hour > alarm_hour AND fault_hour <= alarm_hour + INTERVAL 6 HOUR
GROUP BY sensor_type
