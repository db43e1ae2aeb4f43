-- Rows per (outcome with the hash score, outcome with the latest valid supplied score where one exists).
, latest AS (
  SELECT eventId, confidence FROM (
    SELECT *, row_number() OVER (PARTITION BY eventId ORDER BY scored_at DESC, confidence DESC, scorer) AS n
    FROM event_scores WHERE confidence BETWEEN 0 AND 100
  ) WHERE n = 1
),
both_scores AS (
  SELECT s.eventCategory, s.eventValue, s.confidence AS hash_score, coalesce(l.confidence, s.confidence) AS supplied_score
  FROM scored s LEFT JOIN latest l ON l.eventId = s.eventId
)
SELECT coalesce(h.outcome, 'DEFAULT_NEXT_ACTION') AS hash_outcome,
       coalesce(u.outcome, 'DEFAULT_NEXT_ACTION') AS supplied_outcome,
       count(*) AS rows
FROM both_scores b
LEFT JOIN (SELECT * FROM rule_sets WHERE ruleset = 'cards_default') h
  ON h.category = b.eventCategory AND (h.value IS NULL OR h.value = b.eventValue)
 AND (h.min_confidence IS NULL OR b.hash_score >= h.min_confidence)
 AND (h.max_confidence IS NULL OR b.hash_score < h.max_confidence)
LEFT JOIN (SELECT * FROM rule_sets WHERE ruleset = 'cards_default') u
  ON u.category = b.eventCategory AND (u.value IS NULL OR u.value = b.eventValue)
 AND (u.min_confidence IS NULL OR b.supplied_score >= u.min_confidence)
 AND (u.max_confidence IS NULL OR b.supplied_score < u.max_confidence)
GROUP BY 1, 2
