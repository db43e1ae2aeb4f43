-- Messages per (eventSource, nextEvent) and the share within the source.
SELECT eventSource, nextEvent, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY eventSource) AS share
FROM decided GROUP BY eventSource, nextEvent
