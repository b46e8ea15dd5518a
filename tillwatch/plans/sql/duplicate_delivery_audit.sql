SELECT transaction_id,
    count(*) AS deliveries,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT (user_id, amount, merchant, transaction_timestamp, is_fraud_candidate))
        AS versions,
    min(publish_time) AS first_published,
    max(publish_time) AS last_published,
    CASE
        WHEN versions > 1 THEN 'conflicting'
        WHEN messages > 1 THEN 'republished'
        ELSE 'redelivered'
    END AS duplicate_kind
FROM $parsed(bronze_transactions)
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
