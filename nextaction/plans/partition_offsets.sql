-- Per topic partition: rows, distinct offsets, offset range, gaps and time range (UTC).
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       timezone('UTC', min("timestamp")) AS first_time, timezone('UTC', max("timestamp")) AS last_time
FROM event_messages GROUP BY topic, "partition"
