-- Every message with its reading columns and a verdict: 'valid', 'valueless' or 'bad'.
WITH fields AS (
-- include topic/sql/message_fields.sql
), texts AS (
    SELECT topic_partition, topic_offset,
           max(text) FILTER (field_name = 'device_id') AS id_text,
           max(text) FILTER (field_name = 'sensor_val') AS value_text,
           max(text) FILTER (field_name = 'time') AS time_text,
           max(text) FILTER (field_name = 'device_type' AND json_type = 'string') AS device_type,
           max(text) FILTER (field_name = 'sensor_type' AND json_type = 'string') AS sensor_type,
           max(text) FILTER (field_name = 'location') AS device_location,
           bool_and(field_name <> 'location' OR json_type IN ('string', 'null')) AS location_fits
    FROM fields
    GROUP BY ALL
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(id_text, '-?[0-9]+')
                THEN try_cast(id_text AS BIGINT) END AS device_id,
           CASE WHEN regexp_full_match(value_text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(value_text AS DOUBLE) END AS sensor_val,
           CASE WHEN regexp_full_match(
                         time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                     ) AND time_text >= '0001'
                THEN try_cast(time_text AS TIMESTAMP) END AS event_time
    FROM texts
)
SELECT topic_partition, topic_offset, ingest_ts, msg_key, msg_value,
       event_time, device_id, device_type, sensor_type, sensor_val, device_location,
       CASE WHEN event_time IS NULL OR device_id IS NULL OR device_type IS NULL
                 OR sensor_type IS NULL OR NOT location_fits THEN 'bad'
            WHEN value_text IS NULL THEN 'valueless'
            WHEN isfinite(sensor_val) THEN 'valid'
            ELSE 'bad' END AS verdict
FROM machine_readings LEFT JOIN typed USING (topic_partition, topic_offset)
