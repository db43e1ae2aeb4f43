-- Per account: messages, decisions by kind, first and last broker time (UTC).
SELECT customerAccountNumber, count(*) AS rows,
       count(*) FILTER (WHERE nextEvent = 'CC_PAYMENT_APPROVED') AS approved,
       count(*) FILTER (WHERE nextEvent = 'CC_PAYMENT_DECLINED') AS declined,
       count(*) FILTER (WHERE nextEvent = 'LATE_PAYMENT_WAIVER') AS waived,
       count(*) FILTER (WHERE nextEvent = 'DEFAULT_NEXT_ACTION') AS defaulted,
       timezone('UTC', min("timestamp")) AS first_seen,
       timezone('UTC', max("timestamp")) AS last_seen
FROM decided WHERE customerAccountNumber IS NOT NULL
GROUP BY customerAccountNumber
