WITH lines AS (
    SELECT * REPLACE (regexp_replace(msg_value, '[\r\n]', ' ', 'g') AS msg_value)
    FROM machine_readings
), replayed AS (
    WITH machine_readings AS (SELECT * FROM lines), readings AS (
-- include topic/sql/valid_readings.sql
)
    SELECT * FROM readings
)
SELECT event_time, device_id, device_type, sensor_type, sensor_val, device_location,
       count(*) AS copies
FROM replayed
GROUP BY ALL
