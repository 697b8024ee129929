-- The reading of every valid message, with its place in arrival order.
WITH messages AS (
-- include topic/sql/decoded_messages.sql
)
SELECT * EXCLUDE (msg_key, msg_value, verdict) FROM messages WHERE verdict = 'valid'
