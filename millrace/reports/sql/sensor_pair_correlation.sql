WITH finite AS (
    SELECT * FROM machine_sensors WHERE isfinite(sensor_val)
)
SELECT device_id, a.sensor_type AS sensor_a, b.sensor_type AS sensor_b, count(*) AS pair_count,
       CASE WHEN min(a.sensor_val) < max(a.sensor_val) AND min(b.sensor_val) < max(b.sensor_val)
            THEN corr(a.sensor_val, b.sensor_val) END AS correlation
FROM finite AS a JOIN finite AS b USING (device_id, event_time)
WHERE a.sensor_type < b.sensor_type
GROUP BY ALL
HAVING pair_count >= 30
