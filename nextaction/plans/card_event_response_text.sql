-- The compact JSON response text of every card event under the shipped rules.
WITH scored AS (
  SELECT eventId, eventCategory, eventValue,
         CAST(CAST('0x' || substr(md5('42:' || coalesce(eventId, '')), 1, 8) AS BIGINT) % 101 AS INTEGER) AS confidence
  FROM card_events
),
decided AS (
  SELECT s.eventId, coalesce(r.outcome, 'DEFAULT_NEXT_ACTION') AS nextEvent
  FROM scored s
  LEFT JOIN (SELECT * FROM rule_sets WHERE ruleset = 'cards_default') r
    ON r.category = s.eventCategory
   AND (r.value IS NULL OR r.value = s.eventValue)
   AND (r.min_confidence IS NULL OR s.confidence >= r.min_confidence)
   AND (r.max_confidence IS NULL OR s.confidence < r.max_confidence)
)
SELECT '{"eventId":' || CASE WHEN eventId IS NULL THEN 'null' ELSE CAST(to_json(eventId) AS VARCHAR) END
       || ',"nextEvent":' || CAST(to_json(nextEvent) AS VARCHAR) || '}' AS value
FROM decided
