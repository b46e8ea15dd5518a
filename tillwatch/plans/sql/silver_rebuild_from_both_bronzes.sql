WITH candidates AS (
    SELECT *, 'json' AS origin FROM $parsed(bronze_transactions) WHERE reject_reason IS NULL
    UNION ALL BY NAME
    SELECT *, 'typed' AS origin FROM $usable_typed(typed_bronze)
)
SELECT transaction_id, user_id, amount, merchant, merchant_category, transaction_timestamp,
    is_fraud_candidate, risk_score, amount_bucket, hour_of_day, day_of_week, origin
FROM $enriched(candidates)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY publish_time NULLS LAST, message_id NULLS LAST, origin, user_id, amount, merchant,
        transaction_timestamp, is_fraud_candidate
) = 1
