SELECT msg_key, count(*) AS estimated_messages, sum(count(*)) OVER ()::BIGINT AS total_messages
FROM machine_readings
WHERE msg_key IS NOT NULL
GROUP BY msg_key
QUALIFY estimated_messages * 100 >= total_messages
