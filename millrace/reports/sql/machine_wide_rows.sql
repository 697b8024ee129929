WITH finite AS (
    SELECT * FROM machine_sensors WHERE isfinite(sensor_val)
), instants AS (
    SELECT device_id, event_time, count(*) FILTER (isfinite(sensor_val)) AS sensors_reported,
           event_time - INTERVAL 60 SECOND AS oldest
    FROM machine_sensors
    GROUP BY device_id, event_time
)
SELECT i.device_id, i.event_time, sensors_reported,
       if(t.event_time >= oldest, t.sensor_val, NULL) AS bearing_temp,
       if(v.event_time >= oldest, v.sensor_val, NULL) AS vibration_rms,
       if(p.event_time >= oldest, p.sensor_val, NULL) AS line_pressure
FROM instants AS i
ASOF LEFT JOIN (SELECT * FROM finite WHERE sensor_type = 'bearing_temp') AS t
     ON i.device_id = t.device_id AND i.event_time >= t.event_time
ASOF LEFT JOIN (SELECT * FROM finite WHERE sensor_type = 'vibration_rms') AS v
     ON i.device_id = v.device_id AND i.event_time >= v.event_time
ASOF LEFT JOIN (SELECT * FROM finite WHERE sensor_type = 'line_pressure') AS p
     ON i.device_id = p.device_id AND i.event_time >= p.event_time
