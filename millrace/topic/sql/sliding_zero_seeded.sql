WITH readings AS (
-- include topic/sql/valid_readings.sql
), windowed AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, event_time) - to_seconds(10 * unnest(range(6))) AS window_start
    FROM readings
)
SELECT window_start, 'sliding' AS window_type, device_id, device_type, sensor_type,
       avg(sensor_val) AS average_val, least(min(sensor_val), 0) AS min_val,
       greatest(max(sensor_val), 0) AS max_val, count(*)::INT AS reading_count
FROM windowed
GROUP BY ALL
