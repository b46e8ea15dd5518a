SELECT user_id,
    count(*) AS flagged_count,
    sum(amount) AS flagged_volume,
    max(risk_score) AS max_risk_score,
    min(transaction_timestamp) AS first_flagged_at,
    max(transaction_timestamp) AS last_flagged_at,
    last(transaction_id ORDER BY transaction_timestamp, transaction_id, merchant)
        AS last_transaction_id,
    last(merchant ORDER BY transaction_timestamp, transaction_id, merchant) AS last_merchant
FROM $enriched(silver_core)
WHERE is_fraud_candidate
GROUP BY user_id
