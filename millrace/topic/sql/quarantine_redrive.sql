WITH fields AS (
-- include topic/sql/message_fields.sql
), messages AS (
-- include topic/sql/decoded_messages.sql
), texts AS (
    SELECT topic_partition, topic_offset,
           replace(max(text) FILTER (field_name = 'sensor_val'), ',', '.') AS value_text,
           regexp_extract(
               max(text) FILTER (field_name = 'time'),
               '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                   || '(?:Z|([+-])(\d\d):([0-5]\d))?$',
               ['wall', 'sign', 'hours', 'minutes']
           ) AS parts,
           bool_and(field_name <> 'location' OR json_type IN ('string', 'null')) AS location_fits
    FROM fields
    GROUP BY ALL
), offsets AS (
    SELECT *, coalesce(try_cast(parts.hours AS INT) * 60 + try_cast(parts.minutes AS INT), 0) AS east
    FROM texts
)
SELECT topic_partition, topic_offset,
       try_cast(parts.wall AS TIMESTAMP) - to_minutes(if(parts.sign = '-', -east, east)) AS event_time,
       device_id, device_type, sensor_type, try_cast(value_text AS DOUBLE) AS sensor_val,
       device_location
FROM messages JOIN offsets USING (topic_partition, topic_offset)
WHERE verdict = 'bad' AND location_fits AND east <= 18 * 60
  AND device_id IS NOT NULL AND device_type IS NOT NULL AND sensor_type IS NOT NULL
  AND try_cast(parts.wall AS TIMESTAMP) >= '0001-01-01'
  AND regexp_full_match(value_text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND isfinite(try_cast(value_text AS DOUBLE))
