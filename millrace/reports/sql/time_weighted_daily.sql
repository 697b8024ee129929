WITH holds AS (
    SELECT device_id, sensor_type, sensor_val, event_time,
           least(
               lead(event_time) OVER (PARTITION BY device_id, sensor_type ORDER BY event_time),
               event_time + INTERVAL 1 HOUR
           ) AS held_until
    FROM machine_sensors
    WHERE isfinite(sensor_val)
), dated AS (
    SELECT *, event_time::DATE + unnest([0, 1]) AS reading_date FROM holds
), parts AS (
    SELECT *, epoch_us(least(held_until, (reading_date + 1)::TIMESTAMP))
              - epoch_us(greatest(event_time, reading_date::TIMESTAMP)) AS held
    FROM dated
)
SELECT device_id, sensor_type, reading_date, sum(held) / 1e6 AS covered_seconds,
       sum(sensor_val * held) / sum(held) AS weighted_average
FROM parts
WHERE held > 0
GROUP BY ALL
