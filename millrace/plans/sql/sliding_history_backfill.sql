WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, event_time) - to_seconds(10 * unnest(range(6))) AS window_start
    FROM machine_sensors
    WHERE isfinite(sensor_val)
), computed AS (
    SELECT window_start, 'sliding' AS window_type, device_id, device_type, sensor_type,
           avg(sensor_val) AS average_val, min(sensor_val) AS min_val, max(sensor_val) AS max_val,
           count(*)::INT AS reading_count
    FROM windowed
    GROUP BY ALL
), merged AS (
    SELECT * FROM computed
    UNION ALL BY NAME
    SELECT *
    FROM sensor_aggregates
    ANTI JOIN computed USING (window_start, window_type, device_id, device_type, sensor_type)
)
SELECT *
FROM merged
WHERE window_type = 'sliding'
  AND window_start >= TIMESTAMP '2025-06-03' AND window_start < TIMESTAMP '2025-06-10'
