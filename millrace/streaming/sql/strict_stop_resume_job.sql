WITH verdicts AS (
-- include topic/sql/decoded_messages.sql
), minutes AS (
    SELECT 'event' AS job_name, * FROM (
-- include streaming/sql/event_tumbling_job.sql
    )
    UNION ALL
    SELECT 'arrival', * FROM (
-- include streaming/sql/arrival_minutes.sql
    )
), failures AS (
    SELECT job_name, count(*) AS quarantined,
           min({'at': ingest_ts, 'part': topic_partition, 'place': topic_offset}) AS first_bad
    FROM verdicts, (VALUES ('event'), ('arrival')) jobs (job_name)
    WHERE verdict = 'bad' OR verdict = 'valueless' AND job_name = 'event'
    GROUP BY ALL
)
SELECT job_name, window_start, sensor_type, count(*) AS window_rows,
       sum(reading_count)::BIGINT AS counted_messages, max(max_val) AS max_val,
       max(first_bad.part) AS failed_partition, max(first_bad.place) AS failed_offset,
       coalesce(max(quarantined), 0) AS quarantined_messages
FROM minutes LEFT JOIN failures USING (job_name)
GROUP BY ALL
