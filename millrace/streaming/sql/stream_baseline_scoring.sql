WITH readings AS (
-- include topic/sql/valid_readings.sql
), baselines AS (
    SELECT device_id, sensor_type, avg(sensor_val) AS baseline_mean,
           stddev_samp(sensor_val) AS baseline_sd
    FROM machine_sensors
    WHERE isfinite(sensor_val) AND event_time < TIMESTAMP '2025-06-09 23:55:00'
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(sensor_val) < max(sensor_val)
)
SELECT topic_partition, topic_offset, device_id, sensor_type, event_time, sensor_val,
       baseline_mean, baseline_sd, (sensor_val - baseline_mean) / baseline_sd AS z_score
FROM readings JOIN baselines USING (device_id, sensor_type)
WHERE abs(z_score) > 3
