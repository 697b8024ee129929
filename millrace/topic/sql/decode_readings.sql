WITH readings AS (
-- include topic/sql/valid_readings.sql
)
SELECT * EXCLUDE (ingest_ts) FROM readings
