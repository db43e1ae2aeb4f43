-- One valid, latest supplied score per event id (ties: higher score, then smaller scorer).
SELECT eventId, confidence, scorer, timezone('UTC', scored_at) AS scored_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY eventId ORDER BY scored_at DESC, confidence DESC, scorer) AS n
  FROM event_scores WHERE confidence BETWEEN 0 AND 100
)
WHERE n = 1
