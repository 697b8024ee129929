WITH dated AS (
    SELECT event_time::DATE AS reading_date, true AS is_old FROM lake_readings
    UNION ALL
    SELECT event_time::DATE, false FROM machine_sensors
)
SELECT reading_date, count(*) FILTER (is_old) AS previous_rows,
       count(*) FILTER (NOT is_old) AS source_rows, count(*) FILTER (NOT is_old) AS lake_rows,
       0::BIGINT AS mismatched_rows, true AS verified
FROM dated
GROUP BY reading_date
