WITH stacked AS (
    SELECT *, 1 AS in_source, 0 AS in_lake FROM machine_sensors
    UNION ALL BY NAME
    SELECT *, 0 AS in_source, 1 AS in_lake FROM lake_readings
), copies AS (
    SELECT * EXCLUDE (in_source, in_lake),
           sum(in_source) AS source_copies, sum(in_lake) AS lake_copies
    FROM stacked
    GROUP BY ALL
)
SELECT event_time::DATE AS reading_date,
       sum(lake_copies)::BIGINT AS rows_before, sum(source_copies)::BIGINT AS rows_after,
       CASE WHEN bool_and(source_copies = lake_copies) THEN 'unchanged'
            WHEN rows_before = 0 THEN 'added'
            WHEN rows_after = 0 THEN 'dropped'
            ELSE 'replaced' END AS action
FROM copies
GROUP BY reading_date
