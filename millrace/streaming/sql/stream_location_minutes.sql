WITH firsts AS (
-- include topic/sql/first_deliveries.sql
)
SELECT date_trunc('minute', event_time) AS window_start,
       coalesce(machines.device_location, 'unknown') AS home_location, sensor_type,
       count(*) AS reading_count, count(DISTINCT device_id) AS device_count,
       avg(sensor_val) AS average_val, max(sensor_val) AS max_val
FROM firsts LEFT JOIN machines USING (device_id)
GROUP BY ALL
