WITH minutes AS (
    SELECT * FROM sensor_aggregates WHERE window_start = date_trunc('minute', window_start)
)
SELECT window_start, device_id, device_type, sensor_type,
       s.reading_count AS sliding_count, t.reading_count AS tumbling_count,
       CASE WHEN t.reading_count IS NULL THEN 'only_sliding'
            WHEN s.reading_count IS NULL THEN 'only_tumbling'
            WHEN s.reading_count <> t.reading_count THEN 'count_differs'
            WHEN (s.min_val IS NOT DISTINCT FROM t.min_val OR abs(s.min_val - t.min_val) <= 1e-6)
                 IS NOT TRUE THEN 'extremes_differ'
            WHEN (s.max_val IS NOT DISTINCT FROM t.max_val OR abs(s.max_val - t.max_val) <= 1e-6)
                 IS NOT TRUE THEN 'extremes_differ'
            WHEN (s.average_val IS NOT DISTINCT FROM t.average_val
                  OR abs(s.average_val - t.average_val) <= 1e-6) IS NOT TRUE THEN 'average_differs'
            ELSE 'same' END AS status
FROM (SELECT * FROM minutes WHERE window_type = 'sliding') AS s
FULL JOIN (SELECT * FROM minutes WHERE window_type = 'tumbling') AS t
     USING (window_start, device_id, device_type, sensor_type)
