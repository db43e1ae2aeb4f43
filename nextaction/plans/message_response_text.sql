-- The response text of every message.
SELECT response AS value FROM decided
