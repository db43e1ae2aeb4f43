-- Card events per hash score, every score 0..100 present.
WITH scores AS (
  SELECT CAST(CAST('0x' || substr(md5('42:' || coalesce(eventId, '')), 1, 8) AS BIGINT) % 101 AS INTEGER) AS confidence
  FROM card_events
),
counts AS (SELECT confidence, count(*) AS rows FROM scores GROUP BY confidence)
SELECT CAST(g.confidence AS INTEGER) AS confidence, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM (SELECT range AS confidence FROM range(0, 101)) g
LEFT JOIN counts c ON c.confidence = g.confidence
