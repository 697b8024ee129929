WITH delays AS (
    SELECT *, epoch_us(ingest_ts) - epoch_us(event_time) AS delay
    FROM (
-- include topic/sql/valid_readings.sql
    )
), shifts AS (
    SELECT device_id, if(abs(delay) > 1000000, delay, 0) AS clock_shift_us
    FROM delays
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY delay)
        = (count(*) OVER (PARTITION BY device_id) + 19) // 20
)
SELECT topic_partition, topic_offset, device_id, sensor_type, sensor_val, event_time, clock_shift_us,
       make_timestamp(epoch_us(event_time) + clock_shift_us) AS corrected_time
FROM delays JOIN shifts USING (device_id)
