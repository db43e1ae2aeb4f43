-- Messages per (UTC day of broker time, next action), with the same outcome's count the day
-- before; an outcome that stops has 0 rows on the day after, up to the last day.
, daily AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, nextEvent, count(*) AS rows
  FROM decided GROUP BY 1, 2
), days AS (
  SELECT day, nextEvent FROM daily
  UNION SELECT CAST(day + INTERVAL 1 DAY AS DATE), nextEvent FROM daily WHERE day < (SELECT max(day) FROM daily)
)
SELECT k.day, k.nextEvent, CAST(coalesce(d.rows, 0) AS BIGINT) AS rows, CAST(coalesce(p.rows, 0) AS BIGINT) AS previous_rows,
       CAST(coalesce(d.rows, 0) - coalesce(p.rows, 0) AS BIGINT) AS change
FROM days k LEFT JOIN daily d ON d.nextEvent = k.nextEvent AND d.day = k.day
LEFT JOIN daily p ON p.nextEvent = k.nextEvent AND p.day = k.day - INTERVAL 1 DAY
