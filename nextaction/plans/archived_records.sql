-- Every record of the topic once, with the UTC day of its broker time.
SELECT any_value(key) AS key, any_value(value) AS value, topic, "partition", "offset", any_value("timestamp") AS "timestamp",
       any_value(timestampType) AS timestampType, CAST(any_value("timestamp") AS DATE) AS day
FROM event_messages GROUP BY topic, "partition", "offset"
