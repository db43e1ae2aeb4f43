-- Stand-in card events from the shared events table (kind = event_id mod 13) and their outcomes.
WITH kinds(idx, eventCategory, eventValue) AS (VALUES
  (0, 'CC_BALANCE_PAYMENT', 'LATE_PAYMENT'),
  (1, 'CC_BALANCE_PAYMENT', 'MIN_DUE'),
  (2, 'CC_BALANCE_PAYMENT', 'MIN_DUE'),
  (3, 'CC_TRANSACTION', 'AIRLINE_PURCHASE'),
  (4, 'CC_TRANSACTION', 'MERCHANT_PURCHASE'),
  (5, 'CC_TRANSACTION', 'HOTEL_PURCHASE'),
  (6, 'CC_TRANSACTION', 'ONLINE_PURCHASE'),
  (7, 'DISPUTES', 'CASE_CREATED'),
  (8, 'DISPUTES', 'CASE_CLOSED'),
  (9, 'ONLINE_ACCOUNT', 'PAYMENT_FAILURE'),
  (10, 'ONLINE_ACCOUNT', 'PAYMENT_SUCCESS'),
  (11, 'DISPUTES', 'CASE_REOPENED'),
  (12, 'MARKETING', 'CASE_CREATED')),
scored AS (
  SELECT CAST(e.event_id AS VARCHAR) AS eventId, k.eventCategory, k.eventValue,
         CAST(CAST('0x' || substr(md5('42:' || CAST(e.event_id AS VARCHAR)), 1, 8) AS BIGINT) % 101 AS INTEGER) AS confidence
  FROM events e JOIN kinds k ON e.event_id % 13 = k.idx
)
SELECT eventId,
       CASE
         WHEN eventCategory = 'CC_TRANSACTION' AND confidence >= 25 THEN 'CC_PAYMENT_APPROVED'
         WHEN eventCategory = 'CC_TRANSACTION' AND confidence < 25 THEN 'CC_PAYMENT_DECLINED'
         WHEN eventCategory = 'CC_BALANCE_PAYMENT' AND eventValue = 'LATE_PAYMENT' AND confidence >= 75 THEN 'LATE_PAYMENT_WAIVER'
         WHEN eventCategory = 'CC_BALANCE_PAYMENT' AND eventValue = 'LATE_PAYMENT' AND confidence < 75 THEN 'LATE_PAYMENT_NO_WAIVER'
         WHEN eventCategory = 'CC_BALANCE_PAYMENT' AND eventValue = 'MIN_DUE' THEN 'CC_PAYMENT_RECEIVED'
         WHEN eventCategory = 'DISPUTES' AND eventValue = 'CASE_CREATED' THEN 'DISPUTE_CASE_CREATED'
         WHEN eventCategory = 'DISPUTES' AND eventValue = 'CASE_CLOSED' THEN 'DISPUTE_CASE_CLOSED'
         WHEN eventCategory = 'ONLINE_ACCOUNT' AND eventValue = 'PAYMENT_FAILURE' THEN 'ONLINE_PAYMENT_FAILURE'
         WHEN eventCategory = 'ONLINE_ACCOUNT' AND eventValue = 'PAYMENT_SUCCESS' THEN 'ONLINE_PAYMENT_SUCCESS'
         ELSE 'DEFAULT_NEXT_ACTION'
       END AS nextEvent
FROM scored
