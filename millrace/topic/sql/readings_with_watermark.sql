-- Every valid reading with the greatest event time that arrived before it, less five seconds.
WITH readings AS (
-- include topic/sql/valid_readings.sql
)
SELECT *,
       max(event_time) OVER (
           ORDER BY ingest_ts, topic_partition, topic_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) - INTERVAL 5 SECOND AS watermark
FROM readings
