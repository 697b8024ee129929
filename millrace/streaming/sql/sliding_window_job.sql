WITH readings AS (
-- include topic/sql/valid_readings.sql
), windowed AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, event_time) - to_seconds(10 * unnest(range(6))) AS window_start
    FROM readings
)
SELECT window_start, 'sliding' AS window_type, device_id, device_type, sensor_type,
       avg(sensor_val) AS average_val, min(sensor_val) AS min_val, max(sensor_val) AS max_val,
       count(*)::INT AS reading_count
FROM windowed
WHERE window_start + INTERVAL 65 SECOND <= (SELECT max(event_time) FROM readings)
GROUP BY ALL
