SELECT device_id, sensor_type, event_time, sensor_val,
       avg(sensor_val) OVER earlier AS baseline_mean,
       stddev_samp(sensor_val) OVER earlier AS baseline_sd,
       (sensor_val - baseline_mean) / nullif(baseline_sd, 0) AS z_score
FROM machine_sensors
WHERE isfinite(sensor_val)
WINDOW earlier AS (
    PARTITION BY device_id, sensor_type ORDER BY event_time ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER earlier = 30 AND abs(z_score) > 3
    AND min(sensor_val) OVER earlier < max(sensor_val) OVER earlier
