WITH messages AS (
-- include topic/sql/decoded_messages.sql
), loaded AS (
    SELECT *, count(*) OVER (PARTITION BY topic_partition, date_trunc('second', ingest_ts)) AS rate
    FROM messages
)
SELECT topic_partition, count(*) AS message_count,
       sum(coalesce(strlen(msg_value), 0))::BIGINT AS payload_bytes,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       max(topic_offset) - min(topic_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (verdict <> 'valid') AS invalid_messages,
       count(*) FILTER (verdict = 'valid' AND msg_key IS DISTINCT FROM device_id::VARCHAR)
           AS miskeyed_messages,
       max(rate) AS peak_per_second
FROM loaded
GROUP BY ALL
