WITH with_payload_id AS (
    SELECT message_id, publish_time, transaction_id AS payload_id, attributes AS data
    FROM $parsed(bronze_transactions)
)
SELECT message_id, publish_time, transaction_id AS attribute_id, payload_id,
    CASE
        WHEN transaction_id IS NULL AND payload_id IS NULL THEN 'both_missing'
        WHEN transaction_id IS NULL THEN 'attribute_missing'
        WHEN payload_id IS NULL THEN 'payload_missing'
        ELSE 'different'
    END AS finding
FROM $parsed(with_payload_id)
WHERE NOT coalesce(transaction_id = payload_id, false)
