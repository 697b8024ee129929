WITH computed AS (
-- include streaming/sql/arrival_minutes.sql
)
SELECT * FROM computed
UNION ALL BY NAME
SELECT *
FROM sensor_aggregates
ANTI JOIN computed USING (window_start, window_type, device_id, device_type, sensor_type)
