-- Messages decided with the latest valid supplied score where one exists, else the hash score.
, latest AS (
  SELECT eventId, confidence FROM (
    SELECT *, row_number() OVER (PARTITION BY eventId ORDER BY scored_at DESC, confidence DESC, scorer) AS n
    FROM event_scores WHERE confidence BETWEEN 0 AND 100
  ) WHERE n = 1
),
rescored AS (
  SELECT s.topic, s."partition", s."offset", s.eventId, s.eventCategory, s.eventValue,
         coalesce(l.confidence, s.confidence) AS confidence,
         CASE WHEN l.confidence IS NOT NULL THEN 'supplied' ELSE 'hash' END AS score_source
  FROM scored s
  LEFT JOIN latest l ON l.eventId = s.eventId
)
SELECT x.topic, x."partition", x."offset", x.eventId, x.confidence, x.score_source,
       coalesce(r.outcome, 'DEFAULT_NEXT_ACTION') AS nextEvent
FROM rescored x
LEFT JOIN (SELECT * FROM rule_sets WHERE ruleset = 'cards_default') r
  ON r.category = x.eventCategory
 AND (r.value IS NULL OR r.value = x.eventValue)
 AND (r.min_confidence IS NULL OR x.confidence >= r.min_confidence)
 AND (r.max_confidence IS NULL OR x.confidence < r.max_confidence)
