-- Event ids in two or more messages: rows, distinct records, topics and outcomes.
SELECT eventId, count(*) AS rows,
       count(DISTINCT (topic, "partition", "offset")) AS records,
       count(DISTINCT topic) AS topics,
       count(DISTINCT nextEvent) AS outcomes
FROM decided WHERE eventId IS NOT NULL
GROUP BY eventId HAVING count(*) >= 2
