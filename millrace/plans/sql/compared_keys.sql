-- Every complete reading key of the raw table or the lake, and how the two sides compare on it.
WITH lake AS (
    SELECT *, 1 AS copy
    FROM lake_readings
    WHERE event_time IS NOT NULL AND device_id IS NOT NULL AND sensor_type IS NOT NULL
)
SELECT event_time, device_id, sensor_type,
       count(source.device_type) > 0 AS in_source, count(copy) AS lake_copies,
       any_value(source.sensor_val) AS source_val,
       bool_or(source.device_type IS NOT NULL AND copy IS NOT NULL AND (
           source.device_type IS DISTINCT FROM lake.device_type
           OR source.sensor_val IS DISTINCT FROM lake.sensor_val
           OR source.device_location IS DISTINCT FROM lake.device_location
       )) AS differs
FROM machine_sensors AS source FULL JOIN lake USING (event_time, device_id, sensor_type)
GROUP BY ALL
