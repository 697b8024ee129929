WITH readings AS (
-- include topic/sql/valid_readings.sql
), firsts AS (
-- include topic/sql/first_deliveries.sql
), kept AS (
    SELECT device_id, sensor_type, count(*) AS raw_rows, avg(sensor_val) AS raw_mean
    FROM firsts
    GROUP BY ALL
), counted AS (
    SELECT device_id, sensor_type,
           count(DISTINCT (date_trunc('minute', ingest_ts), device_type)) AS window_rows,
           count(*) AS counted_messages, max(sensor_val) AS max_val
    FROM readings
    GROUP BY ALL
)
SELECT * FROM kept JOIN counted USING (device_id, sensor_type)
