WITH cleaned AS (
    SELECT *, if(isfinite(sensor_val), sensor_val, NULL) AS finite_val FROM machine_sensors
)
SELECT event_time::DATE AS reading_date, device_id, sensor_type,
       count(*) AS row_count, count(finite_val) AS value_count, avg(finite_val) AS average_val,
       min(finite_val) AS min_val, max(finite_val) AS max_val, median(finite_val) AS median_val,
       stddev_samp(finite_val) AS sd_val,
       arg_min(finite_val, event_time) FILTER (finite_val IS NOT NULL) AS first_val,
       arg_max(finite_val, event_time) FILTER (finite_val IS NOT NULL) AS last_val
FROM cleaned
GROUP BY ALL
