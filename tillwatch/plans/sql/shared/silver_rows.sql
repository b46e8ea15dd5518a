-- Silver's columns but for the load time.
SELECT transaction_id, user_id, amount, merchant, merchant_category, transaction_timestamp,
    is_fraud_candidate, risk_score, amount_bucket, hour_of_day, day_of_week
FROM $enriched($rows)
