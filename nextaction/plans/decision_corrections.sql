-- Changes of an event's next action by scores made after its first decision.
-- Every instant at which an event is decided is decided on its own, then compared with the one before.
, firsts AS (
  SELECT eventId, eventCategory, eventValue, "timestamp" AS decided_at, confidence AS built_in
  FROM (
    SELECT *, row_number() OVER (PARTITION BY eventId ORDER BY "timestamp", topic, "partition", "offset") AS n
    FROM scored WHERE eventId IS NOT NULL
  ) WHERE n = 1
),
made AS (
  SELECT eventId, scored_at, max(confidence) AS confidence
  FROM event_scores WHERE confidence BETWEEN 0 AND 100
  GROUP BY eventId, scored_at
),
instants AS (
  SELECT f.*, f.decided_at AS instant,
         coalesce((SELECT arg_max(m.confidence, m.scored_at) FROM made m WHERE m.eventId = f.eventId AND m.scored_at <= f.decided_at), f.built_in) AS confidence
  FROM firsts f
  UNION ALL
  SELECT f.*, m.scored_at, m.confidence FROM firsts f JOIN made m ON m.eventId = f.eventId AND m.scored_at > f.decided_at
),
outcomes AS (
  SELECT i.eventId, i.instant, i.confidence, coalesce(r.outcome, 'DEFAULT_NEXT_ACTION') AS nextEvent
  FROM instants i
  LEFT JOIN (SELECT * FROM rule_sets WHERE ruleset = 'cards_default') r
    ON r.category = i.eventCategory
   AND (r.value IS NULL OR r.value = i.eventValue)
   AND (r.min_confidence IS NULL OR i.confidence >= r.min_confidence)
   AND (r.max_confidence IS NULL OR i.confidence < r.max_confidence)
)
SELECT eventId, instant AS corrected_at, previous_outcome, nextEvent, confidence
FROM (SELECT *, lag(nextEvent) OVER (PARTITION BY eventId ORDER BY instant) AS previous_outcome FROM outcomes)
WHERE previous_outcome != nextEvent
