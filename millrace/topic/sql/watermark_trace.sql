WITH messages AS (
-- include topic/sql/decoded_messages.sql
), rounded AS (
    SELECT * REPLACE (time_bucket(INTERVAL 1 MILLISECOND, event_time) AS event_time)
    FROM messages
    WHERE verdict <> 'bad'
)
SELECT topic_partition, topic_offset, device_id, sensor_type, sensor_val, event_time,
       max(event_time) OVER (
           ORDER BY ingest_ts, topic_partition, topic_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) - INTERVAL 5 SECOND AS current_watermark
FROM rounded
