-- Spark's watermark starts at 1970, so earlier readings are late even in the first batch.
WITH messages AS (
-- include topic/sql/decoded_messages.sql
), readings AS (
    FROM messages WHERE verdict <> 'bad' AND event_time >= TIMESTAMP '1970-01-01'
)
SELECT make_timestamp(epoch_us(event_time) // 10000000 * 10000000) AS window_start,
       device_type, sensor_type, count(*) AS message_count, count(sensor_val) AS value_count,
       avg(sensor_val) AS average_val, min(sensor_val) AS min_val, max(sensor_val) AS max_val
FROM readings
WHERE window_start + INTERVAL 15 SECOND <= (SELECT max(event_time) FROM readings)
GROUP BY ALL
