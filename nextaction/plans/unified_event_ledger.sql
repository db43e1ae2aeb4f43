-- Events of both channels, each by the version that arrived first.
, deliveries AS (
  SELECT 'topic' AS channel, "timestamp" AS arrived_at, eventId, customerAccountNumber, customerGeo, eventDate, eventCategory, eventValue, eventSource FROM parsed
  UNION ALL
  SELECT 'file', landed_at, eventId, customerAccountNumber, customerGeo, eventDate, eventCategory, eventValue, eventSource FROM card_events
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY eventId ORDER BY arrived_at, channel, customerAccountNumber NULLS FIRST, customerGeo NULLS FIRST,
                            eventDate NULLS FIRST, eventCategory NULLS FIRST, eventValue NULLS FIRST, eventSource NULLS FIRST) AS n,
         CAST(CAST('0x' || substr(md5('42:' || eventId), 1, 8) AS BIGINT) % 101 AS INTEGER) AS confidence
  FROM deliveries WHERE eventId IS NOT NULL
),
counted AS (
  SELECT eventId, count(*) AS deliveries,
         count(DISTINCT {'a': customerAccountNumber, 'g': customerGeo, 'd': eventDate, 'c': eventCategory, 'v': eventValue, 's': eventSource}) AS versions
  FROM deliveries WHERE eventId IS NOT NULL GROUP BY eventId
)
SELECT e.eventId, e.channel, e.arrived_at, e.customerAccountNumber, e.customerGeo, e.eventDate, e.eventCategory, e.eventValue, e.eventSource,
       coalesce(r.outcome, 'DEFAULT_NEXT_ACTION') AS nextEvent, c.deliveries, c.versions
FROM ranked e JOIN counted c USING (eventId)
LEFT JOIN (SELECT * FROM rule_sets WHERE ruleset = 'cards_default') r
  ON r.category = e.eventCategory AND (r.value IS NULL OR r.value = e.eventValue)
 AND (r.min_confidence IS NULL OR e.confidence >= r.min_confidence) AND (r.max_confidence IS NULL OR e.confidence < r.max_confidence)
WHERE e.n = 1
