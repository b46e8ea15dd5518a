-- The deliveries whose bytes are null or UTF-8, with `data` as text.
SELECT * REPLACE (TRY(decode(data)) AS data)
FROM $rows AS delivery
WHERE delivery.data IS NULL OR TRY(decode(delivery.data)) IS NOT NULL
