-- The gold fraud table of some transactions.
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY metric_timestamp, merchant) AS merchant_rows
    FROM $enriched($rows)
)
SELECT metric_timestamp,
    count(*) AS total_transactions,
    count(*) FILTER (is_fraud_candidate) AS fraud_transactions,
    fraud_transactions / total_transactions AS fraud_rate,
    sum(amount) AS total_volume,
    coalesce(sum(amount) FILTER (is_fraud_candidate), 0) AS fraud_volume,
    avg(amount) AS avg_transaction_amount,
    avg(amount) FILTER (is_fraud_candidate) AS avg_fraud_amount,
    first(merchant ORDER BY merchant_rows DESC, merchant) AS top_merchant,
    count(DISTINCT user_id) FILTER (is_fraud_candidate) AS high_risk_users_count
FROM counted
GROUP BY metric_timestamp
