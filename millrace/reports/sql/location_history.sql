WITH instants AS (
    SELECT device_id, event_time, min(device_location) AS device_location
    FROM machine_sensors
    WHERE device_location <> ''
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_time)
              - row_number() OVER (PARTITION BY device_id, device_location ORDER BY event_time) AS stay
    FROM instants
)
SELECT device_id, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY device_id ORDER BY min(event_time)) AS valid_to,
       device_location, count(*) AS instant_count
FROM numbered
GROUP BY device_id, device_location, stay
