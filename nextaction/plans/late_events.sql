-- Messages whose broker time is more than an hour after their event time (read as UTC).
SELECT topic, "partition", "offset", eventId, event_time, timezone('UTC', "timestamp") AS "timestamp",
       CAST(floor((epoch_us("timestamp") - epoch_us(event_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM (
  SELECT *, CASE WHEN regexp_full_match(eventDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                 THEN try_cast(eventDate AS TIMESTAMP) END AS event_time
  FROM parsed
)
WHERE event_time IS NOT NULL AND epoch_us("timestamp") - epoch_us(event_time) > 3600000000
