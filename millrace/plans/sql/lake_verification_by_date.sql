WITH compared AS (
-- include plans/sql/compared_keys.sql
), items AS (
    SELECT event_time, in_source, lake_copies, differs, false AS keyless FROM compared
    UNION ALL
    SELECT event_time, false, 1, false, true
    FROM lake_readings
    WHERE event_time IS NULL OR device_id IS NULL OR sensor_type IS NULL
), counted AS (
    SELECT event_time::DATE AS reading_date,
           count(*) FILTER (in_source) AS source_rows,
           sum(lake_copies)::BIGINT AS lake_rows,
           count(*) FILTER (keyless) AS null_key_rows,
           count(*) FILTER (lake_copies = 0) AS missing_keys,
           count(*) FILTER (NOT in_source AND NOT keyless) AS extra_keys,
           count(*) FILTER (lake_copies > 1) AS repeated_keys,
           count(*) FILTER (differs) AS changed_keys
    FROM items
    GROUP BY ALL
)
SELECT *, null_key_rows + missing_keys + extra_keys + repeated_keys + changed_keys = 0 AS verified
FROM counted
