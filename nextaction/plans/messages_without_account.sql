-- Messages that do not name the account 8937046152208, in their bytes or once parsed.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM parsed
WHERE coalesce(contains(hex(key), hex('8937046152208'::BLOB)), false) = false
  AND coalesce(contains(hex(value), hex('8937046152208'::BLOB)), false) = false
  AND customerAccountNumber IS DISTINCT FROM '8937046152208'
