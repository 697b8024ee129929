WITH compared AS (
-- include plans/sql/compared_keys.sql
)
SELECT event_time, device_id, sensor_type,
       CASE WHEN lake_copies = 0 THEN 'missing'
            WHEN NOT in_source THEN 'extra'
            WHEN differs THEN 'changed'
            WHEN lake_copies > 1 THEN 'repeated' END AS status,
       source_val, lake_copies
FROM compared
WHERE status IS NOT NULL
