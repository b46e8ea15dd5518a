SELECT message_id, transaction_id, user_id, amount, merchant, transaction_timestamp,
    is_fraud_candidate, reject_reason IS NULL AS is_valid
FROM $parsed(bronze_transactions)
