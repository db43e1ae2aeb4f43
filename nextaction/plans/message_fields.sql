-- The seven event fields of every message.
SELECT topic, "partition", "offset", customerAccountNumber, customerGeo, eventId, eventDate,
       eventCategory, eventValue, eventSource
FROM parsed
