SELECT label,
    count(transaction_id) AS transactions,
    transactions / nullif((SELECT count(*) FROM silver_core), 0) AS share
FROM (VALUES ('fraudulent', true), ('legitimate', false)) AS labels(label, is_fraud_candidate)
LEFT JOIN silver_core USING (is_fraud_candidate)
GROUP BY label
