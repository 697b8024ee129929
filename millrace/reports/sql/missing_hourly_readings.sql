WITH fitted AS (
    SELECT DISTINCT device_id, unnest(sensor_types) AS sensor_type FROM machines
), expected AS (
    SELECT *, TIMESTAMP '2025-06-03' + to_hours(unnest(range(168))) AS hour_start
    FROM fitted
    WHERE sensor_type IS NOT NULL
), delivered AS (
    SELECT *, date_trunc('hour', event_time) AS hour_start FROM machine_sensors
)
SELECT device_id, sensor_type, hour_start, count(event_time) AS unusable_rows
FROM expected LEFT JOIN delivered USING (device_id, sensor_type, hour_start)
GROUP BY ALL
HAVING count(*) FILTER (isfinite(sensor_val)) = 0
