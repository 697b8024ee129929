WITH readings AS (
-- include topic/sql/valid_readings.sql
), specs AS (
-- include condition/sql/usable_specs.sql
), high AS (
    SELECT * FROM readings JOIN specs USING (sensor_type)
    WHERE sensor_val > nominal_mean + 3 * nominal_sd
)
SELECT heat.topic_partition, heat.topic_offset, heat.device_id, heat.event_time,
       heat.sensor_val AS temp_val, max(shake.sensor_val) AS max_vibration
FROM high AS heat JOIN high AS shake USING (device_id)
WHERE heat.sensor_type = 'bearing_temp' AND shake.sensor_type = 'vibration_rms'
  AND shake.event_time BETWEEN heat.event_time - INTERVAL 10 SECOND AND heat.event_time
GROUP BY ALL
