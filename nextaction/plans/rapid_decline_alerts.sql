-- Declines that are at least the third on their account within 24 hours.
, firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY eventId ORDER BY "timestamp", topic, "partition", "offset") AS n
    FROM decided WHERE eventId IS NOT NULL
  ) WHERE n = 1
),
declines AS (
  SELECT eventId, customerAccountNumber, "timestamp" AS declined_at FROM firsts
  WHERE nextEvent = 'CC_PAYMENT_DECLINED' AND customerAccountNumber IS NOT NULL
)
SELECT d.eventId, d.customerAccountNumber, d.declined_at, count(*) AS recent_declines
FROM declines d JOIN declines o
  ON o.customerAccountNumber = d.customerAccountNumber
 AND o.declined_at <= d.declined_at AND o.declined_at > d.declined_at - INTERVAL 24 HOURS
GROUP BY ALL HAVING count(*) >= 3
