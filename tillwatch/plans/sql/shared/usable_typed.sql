-- The typed rows that silver can take.
SELECT * EXCLUDE ("timestamp"), "timestamp" AS transaction_timestamp
FROM $rows
WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND isfinite(amount)
    AND merchant IS NOT NULL AND "timestamp" IS NOT NULL AND is_fraud_candidate IS NOT NULL
