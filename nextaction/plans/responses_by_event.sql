-- One response per event id: its earliest message by broker time, topic, partition, offset.
SELECT eventId, topic, "partition", "offset", nextEvent, response AS value
FROM (
  SELECT *, row_number() OVER (PARTITION BY eventId ORDER BY "timestamp", topic, "partition", "offset") AS n
  FROM decided WHERE eventId IS NOT NULL
)
WHERE n = 1
