-- Every problem of every stored rule set: missing parts, empty ranges, odd casing, overlaps.
WITH single AS (
  SELECT ruleset, rule, 'no_category' AS problem, CAST(NULL AS VARCHAR) AS other_rule FROM rule_sets WHERE category IS NULL
  UNION ALL
  SELECT ruleset, rule, 'no_outcome', NULL FROM rule_sets WHERE outcome IS NULL
  UNION ALL
  SELECT ruleset, rule, 'empty_range', NULL FROM rule_sets
  WHERE min_confidence IS NOT NULL AND max_confidence IS NOT NULL AND min_confidence >= max_confidence
  UNION ALL
  SELECT ruleset, rule, 'not_canonical', NULL FROM rule_sets
  WHERE category IS DISTINCT FROM upper(trim(category)) OR value IS DISTINCT FROM upper(trim(value))
),
live AS (
  SELECT *, row_number() OVER () AS n, coalesce(min_confidence, 0) AS lo, coalesce(max_confidence, 101) AS hi
  FROM (SELECT DISTINCT ruleset, rule_id, rule, category, value, min_confidence, max_confidence, outcome FROM rule_sets)
  WHERE category IS NOT NULL AND coalesce(min_confidence, 0) < coalesce(max_confidence, 101)
),
overlapping AS (
  SELECT DISTINCT a.ruleset, least(a.rule, b.rule) AS rule, 'overlap' AS problem, greatest(a.rule, b.rule) AS other_rule
  FROM live a JOIN live b
    ON a.ruleset = b.ruleset AND a.category = b.category AND a.n < b.n
   AND (a.value = b.value OR a.value IS NULL OR b.value IS NULL)
   AND greatest(a.lo, b.lo) < least(a.hi, b.hi)
)
SELECT * FROM single
UNION ALL
SELECT * FROM overlapping
