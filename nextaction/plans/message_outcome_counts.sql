-- Messages per next action and the share of all messages.
SELECT nextEvent, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM decided GROUP BY nextEvent
