WITH sided AS (
    SELECT *, event_time < TIMESTAMP '2025-06-08' AS is_earlier
    FROM machine_sensors
    WHERE isfinite(sensor_val)
), reached AS (
    SELECT device_id, sensor_type,
           count(*) FILTER (is_earlier) OVER series AS earlier_count,
           count(*) FILTER (NOT is_earlier) OVER series AS recent_count,
           count(*) FILTER (is_earlier) OVER (series ORDER BY sensor_val) AS earlier_below,
           count(*) FILTER (NOT is_earlier) OVER (series ORDER BY sensor_val) AS recent_below
    FROM sided
    WINDOW series AS (PARTITION BY device_id, sensor_type)
)
SELECT device_id, sensor_type, earlier_count, recent_count,
       max(abs(earlier_below / earlier_count - recent_below / recent_count)) AS ks_distance
FROM reached
WHERE earlier_count >= 20 AND recent_count >= 20
GROUP BY ALL
