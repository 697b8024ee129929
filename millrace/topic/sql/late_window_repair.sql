WITH marked AS (
-- include topic/sql/readings_with_watermark.sql
), windowed AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, event_time) - to_seconds(10 * unnest(range(6))) AS window_start
    FROM marked
)
SELECT window_start, 'sliding' AS window_type, device_id, device_type, sensor_type,
       avg(sensor_val) AS average_val, min(sensor_val) AS min_val, max(sensor_val) AS max_val,
       count(*)::INT AS reading_count,
       count(*) FILTER (window_start + INTERVAL 60 SECOND <= watermark) AS added_readings
FROM windowed
GROUP BY ALL
HAVING added_readings > 0
