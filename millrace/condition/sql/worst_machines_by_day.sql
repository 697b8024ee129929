WITH specs AS (
-- include condition/sql/usable_specs.sql
), days AS (
    SELECT event_time::DATE AS reading_date, device_id,
           count(DISTINCT hour(event_time)) AS alarm_hours, count(*) AS alarm_readings
    FROM machine_sensors JOIN specs USING (sensor_type)
    WHERE isfinite(sensor_val) AND abs(sensor_val - nominal_mean) > 3 * nominal_sd
    GROUP BY ALL
)
SELECT reading_date,
       row_number() OVER (
           PARTITION BY reading_date ORDER BY alarm_hours DESC, alarm_readings DESC, device_id
       )::INT AS day_rank,
       device_id, alarm_hours, alarm_readings
FROM days
QUALIFY day_rank <= 10
