-- Per UTC day of broker time, the three accounts with most declined transactions.
SELECT day, CAST(rank AS INTEGER) AS rank, customerAccountNumber, declines
FROM (
  SELECT day, customerAccountNumber, declines,
         row_number() OVER (PARTITION BY day ORDER BY declines DESC, customerAccountNumber) AS rank
  FROM (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, customerAccountNumber, count(*) AS declines
    FROM decided
    WHERE nextEvent = 'CC_PAYMENT_DECLINED' AND customerAccountNumber IS NOT NULL
    GROUP BY 1, 2
  )
)
WHERE rank <= 3
