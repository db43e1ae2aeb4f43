-- Hits of every rule of each valid rule set (no problem found) over the card events, plus unmatched rows per set.
WITH scored AS (
  SELECT eventCategory, eventValue,
         CAST(CAST('0x' || substr(md5('42:' || coalesce(eventId, '')), 1, 8) AS BIGINT) % 101 AS INTEGER) AS confidence
  FROM card_events
),
live AS (
  SELECT ruleset, rule, category, value,
         coalesce(min_confidence, 0) AS lo, coalesce(max_confidence, 101) AS hi
  FROM rule_sets
  WHERE category IS NOT NULL AND coalesce(min_confidence, 0) < coalesce(max_confidence, 101)
),
flawed AS (
  SELECT ruleset FROM rule_sets
  WHERE category IS NULL OR outcome IS NULL
     OR (min_confidence IS NOT NULL AND max_confidence IS NOT NULL AND min_confidence >= max_confidence)
     OR category IS DISTINCT FROM upper(trim(category)) OR value IS DISTINCT FROM upper(trim(value))
  UNION
  SELECT a.ruleset FROM live a JOIN live b
    ON a.ruleset = b.ruleset AND a.category = b.category AND a.rule < b.rule
   AND (a.value = b.value OR a.value IS NULL OR b.value IS NULL)
   AND greatest(a.lo, b.lo) < least(a.hi, b.hi)
),
valid AS (SELECT DISTINCT ruleset FROM rule_sets WHERE ruleset NOT IN (SELECT ruleset FROM flawed)),
decided AS (
  SELECT v.ruleset, r.rule
  FROM scored s CROSS JOIN valid v
  LEFT JOIN rule_sets r
    ON r.ruleset = v.ruleset
   AND r.category = s.eventCategory
   AND (r.value IS NULL OR r.value = s.eventValue)
   AND (r.min_confidence IS NULL OR s.confidence >= r.min_confidence)
   AND (r.max_confidence IS NULL OR s.confidence < r.max_confidence)
),
hits AS (SELECT ruleset, rule, count(*) AS hits FROM decided GROUP BY 1, 2)
SELECT r.ruleset, r.rule, r.outcome, CAST(coalesce(h.hits, 0) AS BIGINT) AS hits
FROM rule_sets r JOIN valid v ON v.ruleset = r.ruleset
LEFT JOIN hits h ON h.ruleset = r.ruleset AND h.rule = r.rule
UNION ALL
SELECT v.ruleset, NULL AS rule, 'DEFAULT_NEXT_ACTION' AS outcome, CAST(coalesce(h.hits, 0) AS BIGINT) AS hits
FROM valid v LEFT JOIN hits h ON h.ruleset = v.ruleset AND h.rule IS NULL
