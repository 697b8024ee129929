WITH dated AS (
    SELECT 'machine_sensors' AS table_name, event_time::DATE AS partition_date FROM machine_sensors
    UNION ALL
    SELECT 'sensor_aggregates', window_start::DATE FROM sensor_aggregates
)
SELECT table_name, partition_date, count(*) AS rows_before,
       count(*) FILTER (partition_date >= DATE '2025-03-12') AS rows_after,
       partition_date < DATE '2025-03-12' AS dropped
FROM dated
GROUP BY table_name, partition_date
