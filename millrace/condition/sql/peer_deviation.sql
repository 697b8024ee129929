WITH means AS (
    SELECT event_time::DATE AS reading_date, device_type, sensor_type, device_id,
           avg(sensor_val) AS day_mean
    FROM machine_sensors
    WHERE isfinite(sensor_val)
    GROUP BY ALL
), centred AS (
    SELECT *, count(*) OVER peers AS peer_count, median(day_mean) OVER peers AS peer_median
    FROM means
    WINDOW peers AS (PARTITION BY reading_date, device_type, sensor_type)
)
SELECT *, median(abs(day_mean - peer_median)) OVER peers AS peer_mad,
       abs(day_mean - peer_median) > 5 * peer_mad + 1e-6 AS is_outlier
FROM centred
WHERE peer_count >= 5
WINDOW peers AS (PARTITION BY reading_date, device_type, sensor_type)
