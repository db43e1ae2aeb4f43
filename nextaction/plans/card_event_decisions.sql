-- Every card event with its seed-42 hash score and the stored shipped rule set's outcome.
WITH scored AS (
  SELECT customerAccountNumber, customerGeo, eventId, eventDate,
         eventCategory, eventValue, eventSource,
         CAST(CAST('0x' || substr(md5('42:' || coalesce(eventId, '')), 1, 8) AS BIGINT) % 101 AS INTEGER) AS confidence
  FROM card_events
),
shipped AS (SELECT * FROM rule_sets WHERE ruleset = 'cards_default')
SELECT s.customerAccountNumber, s.customerGeo, s.eventId, s.eventDate,
       s.eventCategory, s.eventValue, s.eventSource, s.confidence,
       coalesce(r.outcome, 'DEFAULT_NEXT_ACTION') AS nextEvent
FROM scored s
LEFT JOIN shipped r
  ON r.category = s.eventCategory
 AND (r.value IS NULL OR r.value = s.eventValue)
 AND (r.min_confidence IS NULL OR s.confidence >= r.min_confidence)
 AND (r.max_confidence IS NULL OR s.confidence < r.max_confidence)
