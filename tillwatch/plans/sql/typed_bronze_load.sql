WITH readable AS (SELECT * FROM $decoded(topic_messages))
SELECT transaction_id, user_id, amount, merchant, transaction_timestamp AS "timestamp",
    is_fraud_candidate, 'landing-typed' AS subscription_name, message_id, publish_time
FROM $parsed(readable)
WHERE transaction_id IS NOT NULL
