-- The first valid message to arrive for each reading key.
WITH readings AS (
-- include topic/sql/valid_readings.sql
)
SELECT *
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY event_time, device_id, sensor_type ORDER BY ingest_ts, topic_partition, topic_offset
) = 1
