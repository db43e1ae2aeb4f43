-- Each card event's id with its seed-42 hash score.
SELECT eventId,
       CAST(CAST('0x' || substr(md5('42:' || coalesce(eventId, '')), 1, 8) AS BIGINT) % 101 AS INTEGER) AS confidence
FROM card_events
