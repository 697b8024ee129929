WITH readings AS (
-- include topic/sql/valid_readings.sql
), led AS (
    SELECT event_time,
           max({
               'sent': event_time,
               'machine': device_id,
               'lead_us': epoch_us(event_time) - epoch_us(ingest_ts)
           }) OVER (
               ORDER BY ingest_ts, topic_partition, topic_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest
    FROM readings
)
SELECT newest.machine AS device_id, count(*) AS messages_led,
       count(*) FILTER (event_time <= newest.sent - INTERVAL 5 SECOND) AS readings_made_late,
       max(newest.lead_us) / 1e6 AS max_lead_seconds
FROM led
WHERE newest IS NOT NULL
GROUP BY ALL
