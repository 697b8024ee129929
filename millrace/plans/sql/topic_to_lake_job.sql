WITH ingested AS (
-- include streaming/sql/raw_ingest_job.sql
), known AS (
    SELECT event_time, device_id, sensor_type, true AS was_stored FROM machine_sensors
)
SELECT event_time::DATE AS reading_date, sensor_type, count(*) AS lake_rows,
       count(*) - count(was_stored) AS new_rows, count(DISTINCT device_id) AS device_count,
       avg(sensor_val) FILTER (isfinite(sensor_val)) AS average_val
FROM ingested LEFT JOIN known USING (event_time, device_id, sensor_type)
WHERE event_time >= TIMESTAMP '2025-03-12'
GROUP BY ALL
