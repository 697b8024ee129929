-- Aggregates of the valid and valueless messages per minute of arrival.
WITH messages AS (
-- include topic/sql/decoded_messages.sql
)
SELECT date_trunc('minute', ingest_ts) AS window_start, 'tumbling' AS window_type,
       device_id, device_type, sensor_type,
       avg(sensor_val) AS average_val, min(sensor_val) AS min_val, max(sensor_val) AS max_val,
       count(*)::INT AS reading_count
FROM messages
WHERE verdict <> 'bad'
GROUP BY ALL
