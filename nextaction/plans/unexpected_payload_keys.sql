-- Messages per top-level payload key outside the seven event keys.
SELECT k AS key_name, count(DISTINCT rid) AS rows
FROM pairs
WHERE k NOT IN ('customerAccountNumber', 'customerGeo', 'eventId', 'eventDate', 'eventCategory', 'eventValue', 'eventSource')
GROUP BY k
