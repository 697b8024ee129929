WITH readings AS (
-- include topic/sql/valid_readings.sql
), specs AS (
-- include condition/sql/usable_specs.sql
), in_order AS (
    SELECT device_id, sensor_type, event_time,
           CASE WHEN abs(sensor_val - nominal_mean) > 3 * nominal_sd THEN 'raised'
                WHEN abs(sensor_val - nominal_mean) <= 2 * nominal_sd THEN 'cleared'
           END AS alert_state,
           sensor_val
    FROM readings JOIN specs USING (sensor_type)
    QUALIFY (event_time > max(event_time) OVER (
        PARTITION BY device_id, sensor_type ORDER BY ingest_ts, topic_partition, topic_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT FALSE
)
SELECT *
FROM in_order
WHERE alert_state IS NOT NULL
QUALIFY alert_state
        <> lag(alert_state, 1, 'cleared') OVER (PARTITION BY device_id, sensor_type ORDER BY event_time)
