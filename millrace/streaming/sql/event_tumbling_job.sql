WITH readings AS (
-- include topic/sql/valid_readings.sql
)
SELECT date_trunc('minute', event_time) AS window_start, 'tumbling' AS window_type,
       device_id, device_type, sensor_type,
       avg(sensor_val) AS average_val, min(sensor_val) AS min_val, max(sensor_val) AS max_val,
       count(*)::INT AS reading_count
FROM readings
WHERE window_start + INTERVAL 65 SECOND <= (SELECT max(event_time) FROM readings)
GROUP BY ALL
