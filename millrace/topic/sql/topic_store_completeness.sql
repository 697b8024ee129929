WITH firsts AS (
-- include topic/sql/first_deliveries.sql
)
SELECT date_trunc('minute', ingest_ts) AS arrival_minute, topic_partition, count(*) AS sent_readings,
       count(*) FILTER (sent.sensor_val = kept.sensor_val) AS stored_same,
       count(kept.device_type) FILTER (sent.sensor_val IS DISTINCT FROM kept.sensor_val)
           AS stored_different,
       count(*) - count(kept.device_type) AS not_stored
FROM firsts AS sent LEFT JOIN machine_sensors AS kept USING (event_time, device_id, sensor_type)
GROUP BY ALL
