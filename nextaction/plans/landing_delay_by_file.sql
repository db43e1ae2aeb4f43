-- Per landed file: rows, landing time (UTC), rows over a day late, largest delay in seconds.
WITH timed AS (
  SELECT landed_file, landed_at,
         epoch_us(landed_at) - epoch_us(
           CASE WHEN regexp_full_match(eventDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN try_cast(eventDate AS TIMESTAMP) END) AS delay_us
  FROM card_events
)
SELECT landed_file, count(*) AS rows, timezone('UTC', max(landed_at)) AS landed_at,
       count(*) FILTER (WHERE delay_us > 86400000000) AS late_rows,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM timed GROUP BY landed_file
