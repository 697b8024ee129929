-- The live trace equals the one that is worked out from a recording.
-- include topic/sql/watermark_trace.sql
