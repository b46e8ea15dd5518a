WITH messages AS (
    SELECT message_id, publish_time, data AS bytes, count(*) AS deliveries,
        message_id IN (SELECT message_id FROM bronze_transactions) AS in_bronze
    FROM dead_letter_messages
    GROUP BY message_id, publish_time, data
)
SELECT message_id, publish_time, deliveries,
    CASE
        WHEN in_bronze THEN 'already_landed'
        WHEN bytes IS NOT NULL AND TRY(decode(bytes)) IS NULL THEN 'undecodable'
        ELSE 'landed'
    END AS outcome,
    CASE WHEN outcome = 'landed' THEN TRY(decode(bytes)) END AS data
FROM messages
