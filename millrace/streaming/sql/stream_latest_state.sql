WITH readings AS (
-- include topic/sql/valid_readings.sql
)
SELECT event_time, device_id, device_type, sensor_type, sensor_val, device_location
FROM readings
QUALIFY row_number() OVER (
    PARTITION BY device_id, sensor_type
    ORDER BY event_time DESC, ingest_ts, topic_partition, topic_offset
) = 1
