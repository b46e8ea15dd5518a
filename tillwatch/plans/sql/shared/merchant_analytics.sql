-- The gold merchant table of some transactions.
SELECT merchant, merchant_category, metric_timestamp,
    count(*) AS transaction_count,
    count(*) FILTER (is_fraud_candidate) AS fraud_count,
    fraud_count / transaction_count AS fraud_rate,
    sum(amount) AS total_volume,
    avg(amount) AS avg_transaction_amount
FROM $enriched($rows)
GROUP BY merchant, merchant_category, metric_timestamp
