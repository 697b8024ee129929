WITH readings AS (
-- include topic/sql/valid_readings.sql
)
SELECT device_id, ingest_ts AS last_heard,
       lead(ingest_ts) OVER (PARTITION BY device_id ORDER BY ingest_ts) AS heard_again
FROM readings
QUALIFY coalesce(heard_again, max(ingest_ts) OVER ()) > last_heard + INTERVAL 30 SECOND
