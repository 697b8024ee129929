WITH marked AS (
-- include topic/sql/readings_with_watermark.sql
), delays AS (
    SELECT unnest([0, 5, 15, 60, 300, 3600]) AS delay_seconds
), judged AS (
    SELECT delay_seconds, device_id,
           watermark + to_seconds(5 - delay_seconds) AS bound,
           event_time <= bound AS late,
           date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= bound AS lost
    FROM delays LEFT JOIN marked ON true
)
SELECT delay_seconds, count(device_id) AS reading_count, count(*) FILTER (late) AS late_readings,
       count(*) FILTER (lost) AS lost_readings,
       count(DISTINCT device_id) FILTER (lost) AS affected_devices
FROM judged
GROUP BY ALL
