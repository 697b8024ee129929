WITH fields AS (
-- include topic/sql/message_fields.sql
)
SELECT field_name, json_type, count(*) AS message_count,
       min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen,
       field_name IN ('device_id', 'device_type', 'sensor_type', 'sensor_val', 'location', 'time')
           AS declared
FROM fields
GROUP BY field_name, json_type
