SELECT event_date, merchant_category,
    count(*) AS transaction_count,
    count(*) FILTER (is_fraud_candidate) AS fraud_count,
    fraud_count / transaction_count AS fraud_rate,
    sum(amount) AS total_volume,
    count(DISTINCT user_id) FILTER (is_fraud_candidate) AS high_risk_users_count
FROM $enriched(silver_core)
GROUP BY CUBE (event_date, merchant_category)
HAVING count(*) > 0
