WITH sliding AS (
-- include streaming/sql/sliding_window_job.sql
), tumbling AS (
-- include streaming/sql/arrival_minutes.sql
)
SELECT * FROM sliding UNION ALL SELECT * FROM tumbling
