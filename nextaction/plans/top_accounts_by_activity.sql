-- The ten accounts with most messages (ties by account), with their declines.
SELECT CAST(row_number() OVER (ORDER BY rows DESC, customerAccountNumber) AS INTEGER) AS rank,
       customerAccountNumber, rows, declined
FROM (
  SELECT customerAccountNumber, count(*) AS rows,
         count(*) FILTER (WHERE nextEvent = 'CC_PAYMENT_DECLINED') AS declined
  FROM decided WHERE customerAccountNumber IS NOT NULL
  GROUP BY customerAccountNumber
)
ORDER BY rows DESC, customerAccountNumber
LIMIT 10
