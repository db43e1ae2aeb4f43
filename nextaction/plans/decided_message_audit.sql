-- The audit row of every message: record id, fields, score and outcome.
SELECT topic, "partition", "offset", customerAccountNumber, customerGeo, eventId, eventDate,
       eventCategory, eventValue, eventSource, confidence, nextEvent
FROM decided
