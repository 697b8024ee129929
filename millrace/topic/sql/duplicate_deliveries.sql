WITH readings AS (
-- include topic/sql/valid_readings.sql
)
SELECT event_time, device_id, sensor_type, count(*) AS deliveries,
       count(DISTINCT sensor_val) AS distinct_values,
       first(sensor_val ORDER BY ingest_ts, topic_partition, topic_offset) AS first_val,
       last(sensor_val ORDER BY ingest_ts, topic_partition, topic_offset) AS last_val,
       min(ingest_ts) AS first_arrival, max(ingest_ts) AS last_arrival
FROM readings
GROUP BY ALL
HAVING deliveries > 1
