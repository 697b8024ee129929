WITH readings AS (
-- include topic/sql/valid_readings.sql
), paused AS (
    SELECT *, event_time > lag(event_time) OVER machine + INTERVAL 30 SECOND AS resumes
    FROM readings
    WINDOW machine AS (PARTITION BY device_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY device_id ORDER BY event_time) AS session
    FROM paused
)
SELECT device_id, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS reading_count, count(DISTINCT sensor_type) AS sensor_count
FROM numbered
GROUP BY device_id, session
HAVING ended_at + INTERVAL 35 SECOND
       <= (SELECT time_bucket(INTERVAL 1 MILLISECOND, max(event_time)) FROM readings)
