SELECT topic_partition, topic_offset + 1 AS first_missing,
       lead(topic_offset) OVER log - 1 AS last_missing,
       ingest_ts AS arrival_before, lead(ingest_ts) OVER log AS arrival_after
FROM machine_readings
WINDOW log AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY last_missing >= first_missing
