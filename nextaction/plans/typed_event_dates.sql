-- Each message's event date and its zone-less timestamp when in the feed's own form.
SELECT topic, "partition", "offset", eventDate,
       CASE WHEN regexp_full_match(eventDate, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
            THEN try_cast(eventDate AS TIMESTAMP) END AS event_time
FROM parsed
