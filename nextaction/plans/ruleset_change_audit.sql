-- Card events whose outcome differs between cards_default and cards_strict, with both outcomes.
WITH scored AS (
  SELECT eventId, customerAccountNumber, eventCategory, eventValue,
         CAST(CAST('0x' || substr(md5('42:' || coalesce(eventId, '')), 1, 8) AS BIGINT) % 101 AS INTEGER) AS confidence
  FROM card_events
),
both_sets AS (
  SELECT s.*, coalesce(c.outcome, 'DEFAULT_NEXT_ACTION') AS current_outcome,
         coalesce(n.outcome, 'DEFAULT_NEXT_ACTION') AS candidate_outcome
  FROM scored s
  LEFT JOIN (SELECT * FROM rule_sets WHERE ruleset = 'cards_default') c
    ON c.category = s.eventCategory AND (c.value IS NULL OR c.value = s.eventValue)
   AND (c.min_confidence IS NULL OR s.confidence >= c.min_confidence)
   AND (c.max_confidence IS NULL OR s.confidence < c.max_confidence)
  LEFT JOIN (SELECT * FROM rule_sets WHERE ruleset = 'cards_strict') n
    ON n.category = s.eventCategory AND (n.value IS NULL OR n.value = s.eventValue)
   AND (n.min_confidence IS NULL OR s.confidence >= n.min_confidence)
   AND (n.max_confidence IS NULL OR s.confidence < n.max_confidence)
)
SELECT * FROM both_sets WHERE current_outcome <> candidate_outcome
