SELECT date_trunc('hour', window_start) AS hour_start, device_id, device_type, sensor_type,
       count(*) AS window_count, sum(stored.reading_count)::BIGINT AS reading_count,
       sum(stored.average_val * stored.reading_count) FILTER (isfinite(stored.average_val))
           / sum(stored.reading_count) FILTER (isfinite(stored.average_val)) AS average_val,
       min(stored.min_val) FILTER (isfinite(stored.min_val)) AS min_val,
       max(stored.max_val) FILTER (isfinite(stored.max_val)) AS max_val
FROM sensor_aggregates AS stored
WHERE window_type = 'tumbling' AND stored.reading_count > 0
GROUP BY ALL
