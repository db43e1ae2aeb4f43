-- Every message payload, byte for byte.
SELECT value FROM event_messages
