-- Shared CTEs: every message parsed (last repeated key wins, numbers as text),
-- scored with the seed-42 hash and decided by the stored shipped rule set.
WITH raw AS MATERIALIZED (
  SELECT rid, key, value, topic, "partition", "offset", "timestamp", timestampType,
         CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM (SELECT row_number() OVER () AS rid, *,
               regexp_replace(coalesce(try(decode(value)), decode(value, 'replace')), '^\x{FEFF}', '') AS txt
        FROM event_messages)
),
pairs AS (
  SELECT r.rid, je.key AS k, je.id,
         CASE WHEN je.type = 'VARCHAR' THEN je.value ->> '$'
              WHEN je.type = 'NULL' THEN NULL
              ELSE CAST(je.value AS VARCHAR) END AS v
  FROM raw r, json_each(r.j) je
  WHERE r.j IS NOT NULL
),
lastv AS (SELECT rid, k, arg_max(v, id) AS v FROM pairs GROUP BY rid, k),
fields AS (
  SELECT rid,
    max(CASE WHEN k = 'customerAccountNumber' THEN v END) AS customerAccountNumber,
    max(CASE WHEN k = 'customerGeo' THEN v END) AS customerGeo,
    max(CASE WHEN k = 'eventId' THEN v END) AS eventId,
    max(CASE WHEN k = 'eventDate' THEN v END) AS eventDate,
    max(CASE WHEN k = 'eventCategory' THEN v END) AS eventCategory,
    max(CASE WHEN k = 'eventValue' THEN v END) AS eventValue,
    max(CASE WHEN k = 'eventSource' THEN v END) AS eventSource
  FROM lastv GROUP BY rid
),
parsed AS (
  SELECT r.rid, r.key, r.value, r.topic, r."partition", r."offset", r."timestamp", r.timestampType, r.j,
         f.customerAccountNumber, f.customerGeo, f.eventId, f.eventDate, f.eventCategory, f.eventValue, f.eventSource
  FROM raw r LEFT JOIN fields f ON f.rid = r.rid
),
scored AS (
  SELECT *, CAST(CAST('0x' || substr(md5('42:' || coalesce(eventId, '')), 1, 8) AS BIGINT) % 101 AS INTEGER) AS confidence
  FROM parsed
),
decided AS (
  SELECT s.*, coalesce(r.outcome, 'DEFAULT_NEXT_ACTION') AS nextEvent,
         '{"eventId":' || CASE WHEN s.eventId IS NULL THEN 'null' ELSE CAST(to_json(s.eventId) AS VARCHAR) END
         || ',"nextEvent":' || CAST(to_json(coalesce(r.outcome, 'DEFAULT_NEXT_ACTION')) AS VARCHAR) || '}' AS response
  FROM scored s
  LEFT JOIN (SELECT * FROM rule_sets WHERE ruleset = 'cards_default') r
    ON r.category = s.eventCategory
   AND (r.value IS NULL OR r.value = s.eventValue)
   AND (r.min_confidence IS NULL OR s.confidence >= r.min_confidence)
   AND (r.max_confidence IS NULL OR s.confidence < r.max_confidence)
)
