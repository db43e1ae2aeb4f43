-- Messages that carry no usable event, with the reason.
SELECT topic, "partition", "offset", reason, value
FROM (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_payload'
         WHEN octet_length(value) = 0 THEN 'empty_payload'
         WHEN j IS NULL THEN 'not_json_object'
         WHEN customerAccountNumber IS NULL AND customerGeo IS NULL AND eventId IS NULL AND eventDate IS NULL
              AND eventCategory IS NULL AND eventValue IS NULL AND eventSource IS NULL THEN 'no_event_fields'
    END AS reason
  FROM parsed
)
WHERE reason IS NOT NULL
