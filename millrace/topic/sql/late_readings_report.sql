WITH marked AS (
-- include topic/sql/readings_with_watermark.sql
), windowed AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, event_time) - to_seconds(10 * unnest(range(6))) AS window_start
    FROM marked
), losses AS (
    SELECT topic_partition, topic_offset, device_id, event_time, watermark,
           count(*) FILTER (window_start + INTERVAL 60 SECOND <= watermark) AS missed
    FROM windowed
    GROUP BY ALL
)
SELECT device_id, count(*) AS reading_count,
       count(*) FILTER (event_time <= watermark) AS late_readings,
       count(*) FILTER (missed = 6) AS dropped_readings,
       sum(missed)::BIGINT AS missed_windows,
       max(epoch_us(watermark) - epoch_us(event_time)) FILTER (event_time <= watermark) / 1e6
           AS max_lateness_seconds
FROM losses
GROUP BY ALL
