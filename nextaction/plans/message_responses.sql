-- One response per message, with its record id.
SELECT topic, "partition", "offset", eventId, nextEvent, response AS value FROM decided
