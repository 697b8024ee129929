-- The top-level fields of every message that is one standard JSON object; the last of a name counts.
-- DuckDB also accepts NaN, infinity and trailing commas, so those are looked for outside strings.
WITH objects AS (
    SELECT topic_partition, topic_offset, ingest_ts,
           CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{')
                     AND NOT regexp_matches(
                         regexp_replace(msg_value, '"([^"\\]|\\.)*"', '""', 'g'),
                         '(?i)nan|inf|,\s*[}\]]'
                     )
                THEN msg_value END AS object
    FROM machine_readings
), listed AS (
    SELECT topic_partition, topic_offset, ingest_ts,
           unnest(json_keys(object)) AS field_name,
           unnest(range(len(json_keys(object)))) AS place,
           unnest(json_type(object, '$.*')) AS kind,
           unnest(json_extract_string(object, '$.*')) AS text
    FROM objects
)
SELECT topic_partition, topic_offset, ingest_ts, field_name, text,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type
FROM listed
QUALIFY place = max(place) OVER (PARTITION BY topic_partition, topic_offset, field_name)
