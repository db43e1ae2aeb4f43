-- The message table, every record and column (broker time as UTC).
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM event_messages
