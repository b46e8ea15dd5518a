-- The first valid message of each id.
SELECT *
FROM $parsed($rows)
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY publish_time NULLS LAST, message_id NULLS LAST, data
) = 1
