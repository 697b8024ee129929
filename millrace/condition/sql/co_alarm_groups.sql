WITH RECURSIVE specs AS (
-- include condition/sql/usable_specs.sql
), alarms AS (
    SELECT DISTINCT device_id, date_trunc('hour', event_time) AS hour_start,
           device_location, sensor_type
    FROM machine_sensors JOIN specs USING (sensor_type)
    WHERE isfinite(sensor_val) AND abs(sensor_val - nominal_mean) > 3 * nominal_sd
      AND device_location <> ''
), links AS (
    SELECT a.device_id, b.device_id AS partner
    FROM alarms AS a JOIN alarms AS b USING (hour_start, device_location, sensor_type)
    WHERE a.device_id <> b.device_id
    GROUP BY ALL
    HAVING count(*) >= 3
), reached AS (
    SELECT device_id, device_id AS member FROM links
    UNION
    SELECT reached.device_id, partner FROM reached JOIN links ON member = links.device_id
), degrees AS (
    SELECT device_id, count(*) AS direct_links FROM links GROUP BY ALL
)
SELECT device_id, min(member) AS group_id, count(*) AS group_size, direct_links
FROM reached JOIN degrees USING (device_id)
GROUP BY ALL
