WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY device_id, sensor_type ORDER BY event_time)
           - row_number() OVER (PARTITION BY device_id, sensor_type, sensor_val ORDER BY event_time)
               AS run
    FROM machine_sensors
)
SELECT device_id, sensor_type, min(event_time) AS started_at, max(event_time) AS ended_at,
       sensor_val AS stuck_val, count(*) AS reading_count
FROM numbered
WHERE isfinite(sensor_val)
GROUP BY device_id, sensor_type, sensor_val, run
HAVING reading_count >= 5
