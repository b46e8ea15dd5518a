SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies
FROM silver_core
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingestion_timestamp NULLS LAST, transaction_timestamp, amount, user_id, merchant,
        is_fraud_candidate
) = 1
