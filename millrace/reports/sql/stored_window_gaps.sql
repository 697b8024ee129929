WITH neighbours AS (
    SELECT window_type, device_id, device_type, sensor_type, window_start AS window_before,
           lead(window_start) OVER (
               PARTITION BY window_type, device_id, device_type, sensor_type ORDER BY window_start
           ) AS window_after
    FROM sensor_aggregates
    WHERE window_type IN ('sliding', 'tumbling')
)
SELECT *,
       (epoch_us(window_after) - epoch_us(window_before) - 1)
           // if(window_type = 'sliding', 10000000, 60000000) AS missing_windows,
       (epoch_us(window_after) - epoch_us(window_before)) / 1e6 AS gap_seconds,
       gap_seconds > 900 AS likely_pause
FROM neighbours
WHERE missing_windows > 0
