-- Transactions and late payments at or above, and below, every possible threshold.
, latest AS (
  SELECT eventId, confidence FROM (
    SELECT *, row_number() OVER (PARTITION BY eventId ORDER BY scored_at DESC, confidence DESC, scorer) AS n
    FROM event_scores WHERE confidence BETWEEN 0 AND 100
  ) WHERE n = 1
),
judged AS (
  SELECT CASE WHEN l.eventId IS NULL THEN 'hash' ELSE 'supplied' END AS score_source, coalesce(l.confidence, s.confidence) AS confidence,
         CASE WHEN eventCategory = 'CC_TRANSACTION' THEN 'transaction'
              WHEN eventCategory = 'CC_BALANCE_PAYMENT' AND eventValue = 'LATE_PAYMENT' THEN 'late_payment' END AS kind
  FROM scored s LEFT JOIN latest l ON l.eventId = s.eventId
)
SELECT g.score_source, g.kind, CAST(t.threshold AS INTEGER) AS threshold,
       count(j.kind) FILTER (j.confidence >= t.threshold) AS passed, count(j.kind) FILTER (j.confidence < t.threshold) AS failed
FROM (VALUES ('supplied', 'transaction'), ('supplied', 'late_payment'), ('hash', 'transaction'), ('hash', 'late_payment')) g(score_source, kind)
CROSS JOIN range(102) t(threshold)
LEFT JOIN judged j ON j.score_source = g.score_source AND j.kind = g.kind
GROUP BY ALL
