-- For every event, what its account did at earlier instants.
, firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY eventId ORDER BY "timestamp", topic, "partition", "offset") AS n
    FROM parsed WHERE eventId IS NOT NULL
  ) WHERE n = 1
)
SELECT e.eventId, e.customerAccountNumber, e."timestamp" AS arrived_at, count(o.eventId) AS earlier_events,
       count(*) FILTER (o."timestamp" > e."timestamp" - INTERVAL 24 HOURS) AS last_day_events,
       count(*) FILTER (o.eventCategory = 'CC_BALANCE_PAYMENT' AND o.eventValue = 'LATE_PAYMENT') AS late_payments,
       count(*) FILTER (o.eventCategory = 'ONLINE_ACCOUNT' AND o.eventValue = 'PAYMENT_FAILURE') AS payment_failures,
       count(*) FILTER (o.eventCategory = 'DISPUTES' AND o.eventValue = 'CASE_CREATED') AS disputes,
       CAST(floor((epoch_us(e."timestamp") - epoch_us(max(o."timestamp"))) / 1000000) AS BIGINT) AS seconds_since_last
FROM firsts e LEFT JOIN firsts o ON o.customerAccountNumber = e.customerAccountNumber AND o."timestamp" < e."timestamp"
GROUP BY e.eventId, e.customerAccountNumber, e."timestamp"
