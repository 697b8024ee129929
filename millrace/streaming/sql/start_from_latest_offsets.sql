WITH messages AS (
-- include topic/sql/decoded_messages.sql
), seen AS (
    SELECT *, ingest_ts >= TIMESTAMP '2025-06-10' AS consumed FROM messages
)
SELECT topic_partition,
       count(*) FILTER (NOT consumed) AS skipped_messages,
       count(*) FILTER (consumed) AS consumed_messages,
       min(topic_offset) FILTER (consumed) AS first_offset,
       max(topic_offset) FILTER (consumed) AS last_offset,
       count(*) FILTER (consumed AND verdict = 'valid') AS valid_readings
FROM seen
GROUP BY ALL
