WITH windowed AS (
    SELECT *, date_trunc('hour', event_time) - to_hours(unnest(range(6))) AS window_start
    FROM machine_sensors
    WHERE isfinite(sensor_val)
)
SELECT window_start, device_id, device_type, sensor_type, count(*) AS reading_count,
       sqrt(avg(sensor_val * sensor_val)) AS rms_val,
       max(sensor_val) - min(sensor_val) AS peak_to_peak,
       if(rms_val = 0, 0, max(abs(sensor_val)) / rms_val) AS crest_factor
FROM windowed
GROUP BY window_start, device_id, device_type, sensor_type
