-- Messages per (UTC hour of broker time, next action).
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS window_start, nextEvent, count(*) AS rows
FROM decided GROUP BY 1, 2
