-- Messages whose (category, value) is outside the feed's eleven kinds.
SELECT eventCategory, eventValue, count(*) AS rows,
       count(*) FILTER (WHERE nextEvent <> 'DEFAULT_NEXT_ACTION') AS decided
FROM decided
WHERE NOT coalesce(
  (eventCategory = 'CC_BALANCE_PAYMENT' AND eventValue IN ('LATE_PAYMENT', 'MIN_DUE'))
  OR (eventCategory = 'CC_TRANSACTION' AND eventValue IN ('AIRLINE_PURCHASE', 'MERCHANT_PURCHASE', 'HOTEL_PURCHASE', 'ONLINE_PURCHASE'))
  OR (eventCategory = 'DISPUTES' AND eventValue IN ('CASE_CREATED', 'CASE_CLOSED'))
  OR (eventCategory = 'ONLINE_ACCOUNT' AND eventValue IN ('PAYMENT_FAILURE', 'PAYMENT_SUCCESS')), false)
GROUP BY eventCategory, eventValue
