SELECT transaction_id, user_id, merchant, amount, transaction_timestamp, risk_score
FROM $enriched(silver_core)
WHERE is_fraud_candidate
