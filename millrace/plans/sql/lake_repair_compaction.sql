WITH versions AS (
    SELECT event_time, device_id, device_type, sensor_type, sensor_val, device_location,
           count(*) AS copies
    FROM lake_readings
    WHERE event_time IS NOT NULL AND device_id IS NOT NULL
      AND device_type IS NOT NULL AND sensor_type IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM versions QUALIFY count(*) OVER (PARTITION BY event_time, device_id, sensor_type) = 1
